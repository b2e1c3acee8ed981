"""Operations for preparing language-model training data: filtering, deduplication, mixing, scoring, encoding."""
