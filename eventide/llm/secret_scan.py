"""Finds credentials in whole texts: known formats by pattern, unknown ones by their randomness.

Random keys have no format, but their characters are spread evenly. Over each long run of
key characters a window slides along; the Shannon entropy inside it is kept up to date from
the counts of the one character that enters and the one that leaves. A run is reported when
some window passes the threshold of its character class, unless an allow-list pattern
explains it. What a known format covers is taken out first, and the rest of its run is
judged by itself; so are ordinary words and numbers, of which paths and file names consist.

Texts are scanned in pieces, cut where no secret can lie across, so the time for a long
text grows with its length. Everything is a column expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.rows import packed, unpacked

# kind: (pattern, group whose length counts, fewest characters of it)
PATTERNS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}+", 0, 24),
}
KINDS = [*PATTERNS, "entropy"]

WINDOW = 20
CANDIDATE = r"[A-Za-z0-9+/_=-]{%d,}+" % WINDOW
# character class: (stretch of a run that is measured, least entropy in bits of some window); the first class that matches counts.
# Long names and joined words come close to random letters: those need runs of consonants that no syllables have, or more entropy.
CONSONANTS = "[b-df-hj-np-tv-xzB-DF-HJ-NP-TV-XZ]{5}"
CLASSES = {
    "hexadecimal": (r"^(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]+$", 3.0),
    "base64": (r"^(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z]).+$", 3.8),
    "lower case and digits": (r"(?<![a-z0-9])(?=[a-z]*+[0-9]++[a-z]++[0-9])[a-z0-9]{%d,}+" % WINDOW, 3.5),
    "upper case and digits": (r"(?<![A-Z0-9])(?=[A-Z]*+[0-9]++[A-Z]++[0-9])[A-Z0-9]{%d,}+" % WINDOW, 3.5),
    "letters without syllables": (r"(?<![A-Za-z])(?=[A-Za-z]*%s[A-Za-z]*%s)[A-Za-z]{%d,}+" % (CONSONANTS, CONSONANTS, WINDOW), 3.5),
    "letters": (r"(?<![A-Za-z])[A-Za-z]{%d,}+" % WINDOW, 4.1),
}
# runs that look random but are no secrets: UUIDs, checksums in lock files, placeholders, counting runs
ALLOWED = (
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"^(sha1|sha256|sha384|sha512|md5)[-_=]",
    r"(?i)example|placeholder|your[-_]|x{6}",
    r"(?i)abcdefgh|01234567",
)
# words and numbers between the separators of a run: lower-case or joined capitalised words, capitals, dates, versions
WORDS = r"(?<![A-Za-z0-9+])(?:[A-Z]?[a-z]{1,18}(?:[A-Z][a-z]{1,18})*[0-9]{0,2}|[A-Z]{1,18}|[0-9]{1,14})(?![A-Za-z0-9+])"
REMOVED = "[removed]"

# a piece ends after a line, or at a space that no format allows inside a secret
CUT = r"(?:\n|(?<![\x20:=])\x20(?![\x20:=])|\z)"
PIECE = rf"(?s).{{1,4000}}{CUT}|.+?{CUT}"
NO_SPANS = "array<struct<start:int,rank:int,end:int>>"


def _pattern_spans(text: Column, pattern: str, kind: str, group: int = 0, least: int = 1) -> Column:
    """Spans (start, rank, end) of the pattern's matches, in code points; matches with a too short group are left out.

    The text between matches and the matches themselves are laid end to end, so their
    lengths add up to the positions.
    """
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )
    rank = F.lit(KINDS.index(kind))
    none = F.array().cast(NO_SPANS)

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), rank.alias("rank"), end.alias("end"))
        found = F.coalesce(F.length(part["value"]) >= least, F.lit(False))
        return F.struct(end.alias("at"), F.when(found, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    scanned = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda state: state["spans"])
    return F.when(text.rlike(pattern), scanned).otherwise(none)


def peak_entropy(run: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``window`` characters in a row."""

    def weight(count: Column) -> Column:  # a character's share of the sum that entropy is taken from
        return F.when(count > 1, count * F.log2(count)).otherwise(F.lit(0.0))

    def count(char: Column, held: Column) -> Column:
        return F.length(held) - F.length(F.replace(held, char, F.lit("")))

    def slide(state: Column, char: Column) -> Column:
        held, total = state["held"], state["total"]
        full = F.length(held) == window
        first = F.substring(held, 1, 1)
        leaving = F.when(full, weight(count(first, held)) - weight(count(first, held) - 1)).otherwise(F.lit(0.0))
        return F.struct(
            F.when(full, F.substring(held, 2, window)).otherwise(held).alias("held"), (total - leaving).alias("total"), char.alias("char"), state["peak"].alias("peak")
        )

    def enter(state: Column) -> Column:
        seen = count(state["char"], state["held"])
        total = state["total"] + weight(seen + 1) - weight(seen)
        held = F.concat(state["held"], state["char"])
        entropy = F.when(F.length(held) == window, F.log2(F.lit(float(window))) - total / window).otherwise(F.lit(0.0))
        return F.struct(held.alias("held"), total.alias("total"), F.greatest(state["peak"], entropy).alias("peak"))

    start = F.struct(F.lit("").alias("held"), F.lit(0.0).alias("total"), F.lit(0.0).alias("peak"))
    once = lambda state, char: F.element_at(F.transform(F.array(slide(state, char)), enter), 1)
    return F.aggregate(F.split(run, ""), start, once, lambda state: state["peak"])


def _without(text: Column, spans: Column) -> Column:
    """``text`` with the ordered ``spans`` blanked out, so that all positions stay."""

    def blank(state: Column, span: Column) -> Column:
        start, end = F.greatest(state["at"], span["start"]), F.greatest(state["at"], span["end"])
        kept = F.substring(text, state["at"] + 1, start - state["at"])
        return F.struct(end.alias("at"), F.concat(state["out"], kept, F.repeat(F.lit(" "), end - start)).alias("out"))

    rest = lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), blank, rest)).otherwise(text)


def _entropy_spans(text: Column, found: Column, allowed: Sequence[str]) -> Column:
    """Spans of random-looking runs outside the ``found`` spans that no allow-list pattern matches."""

    def suspicious(span: Column) -> Column:
        run = F.regexp_replace(F.substring(text, span["start"] + 1, span["end"] - span["start"]), WORDS, "")
        least = F.coalesce(*(F.when(run.rlike(shape), F.lit(bits)) for shape, bits in CLASSES.values()))
        stretch = F.coalesce(*(F.when(run.rlike(shape), F.regexp_extract(run, shape, 0)) for shape, _ in CLASSES.values()))
        random = (F.length(F.regexp_replace(run, "[/_=-]+", "")) >= WINDOW) & F.coalesce(peak_entropy(stretch) >= least, F.lit(False))
        for pattern in allowed:
            random = ~F.substring(text, span["start"] + 1, span["end"] - span["start"]).rlike(pattern) & random
        return random

    candidates = F.transform(F.array(_without(text, found)), lambda rest: _pattern_spans(rest, CANDIDATE, "entropy"))
    return F.filter(F.element_at(candidates, 1), suspicious)


def _scan_piece(text: Column, allowed: Sequence[str]) -> Column:
    """Length, spans of known formats and all spans of one piece of text."""
    known = F.array_sort(F.concat(*(_pattern_spans(text, pattern, kind, group, least) for kind, (pattern, group, least) in PATTERNS.items())))
    both = F.transform(F.array(known), lambda k: F.struct(
        F.length(text).alias("length"), k.alias("known"), F.array_sort(F.concat(k, _entropy_spans(text, k, allowed))).alias("all")
    ))
    return F.element_at(both, 1)


def _scanned(docs: DataFrame, allowed: Sequence[str]) -> DataFrame:
    """``docs`` with the text in ``pieces`` and the spans in each of them in ``scanned``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.withColumn("pieces", F.regexp_extract_all(text, F.lit(PIECE), F.lit(0)))
    return docs.withColumn("scanned", F.transform("pieces", lambda piece: _scan_piece(piece, allowed)))


def scan_secrets(docs: DataFrame, allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """``docs`` with two more columns, ``pattern_spans`` and ``secret_spans``: arrays of (start, rank, end).

    Positions are code points, the end exclusive; ``rank`` is the position in KINDS. The
    first holds matches of known formats, the second those and random-looking runs; both
    are in order of start, then rank. A null text has no spans. Every row is kept as it is.
    """
    ends = F.aggregate("scanned", F.array(F.lit(0)), lambda ends, piece: F.concat(ends, F.array(F.element_at(ends, -1) + piece["length"])))
    docs = _scanned(docs, allowed).withColumn("starts", ends)

    def placed(kind: str) -> Column:
        def shift(piece: Column, start: Column) -> Column:
            return F.transform(piece[kind], lambda s: F.struct((s["start"] + start).alias("start"), s["rank"].alias("rank"), (s["end"] + start).alias("end")))

        pairs = F.arrays_zip(F.col("scanned").alias("piece"), F.slice("starts", 1, F.size("scanned")).alias("start"))
        return F.flatten(F.transform(pairs, lambda p: shift(p["piece"], p["start"])))

    return docs.withColumns({"pattern_spans": placed("known"), "secret_spans": placed("all")}).drop("pieces", "scanned", "starts")


def _cleaned(text: Column, spans: Column) -> Column:
    """One piece of text with a marker in place of each span, overlapping ones under the first one's marker."""

    def cut(state: Column, span: Column) -> Column:
        before = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.when(
            span["start"] >= state["at"], F.struct(span["end"].alias("at"), F.concat(state["out"], before, F.lit(REMOVED)).alias("out"))
        ).otherwise(F.struct(F.greatest(state["at"], span["end"]).alias("at"), state["out"].alias("out")))

    rest = lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut, rest)).otherwise(text)


def remove_secrets(docs: DataFrame, allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a marker; ``n_chars`` is the new length.

    Every row stays, repeated ones too. A null text stays null, an empty one empty.
    """
    scanned = _scanned(packed(docs, text=F.col("text")), allowed)
    pairs = F.arrays_zip(F.col("pieces").alias("text"), F.col("scanned.all").alias("spans"))
    cleaned = F.array_join(F.transform(pairs, lambda p: _cleaned(p["text"], p["spans"])), "")
    scanned = scanned.withColumn("text", F.when(F.col("text").isNotNull(), cleaned))
    return unpacked(scanned, docs.columns, text=F.col("text"), n_chars=F.length("text").cast("long"))


def _listed(spans: Column) -> Column:
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["rank"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document the number of matches of each known format and all spans as ``kind:start:end`` lists."""
    ranks = F.transform("pattern_spans", lambda s: s["rank"])
    counts = [(F.size(ranks) - F.size(F.array_remove(ranks, k))).cast("long").alias(f"n_{kind}") for k, kind in enumerate(PATTERNS)]
    return scan_secrets(docs.select("doc_id", "text")).select(
        "doc_id", *counts, F.sha2(_listed(F.col("pattern_spans")).cast("binary"), 256).alias("base_sha256"), _listed(F.col("secret_spans")).alias("spans")
    )


def run_secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Scans every document for secrets."""
    return secret_report(spark.read.parquet(f"{folder}/documents.parquet"))
