"""Secrets in texts: known patterns, and strings that look drawn at random.

Patterns find assigned passwords and tokens, access keys and long hex strings.
Secrets without such a mark are told by their letters: two character Markov
models, one of random strings and one of ordinary identifiers, are trained
from what the patterns find and what they don't in a sample of texts, and a
long string is reported if the first model explains it clearly better.

Everything is DataFrame expressions.  Positions of matches follow from the
lengths of the matches and of the text between them.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kind, pattern, group whose length counts, least length.
PATTERNS = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
KINDS = ("assign", "access", "hex", "random")
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-="
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
SAMPLE_TEXTS = 20_000  # training reads about so many texts
BACK_OFF = 5.0  # occurrences that a character's overall frequency counts for
LEAST_CHARACTERS = 10  # different ones; rules and other ornaments have fewer
LEAST_RATIO = 0.8  # natural log-likelihood ratio per character from which a string counts as random

CHUNK = 256  # matches handled together, so that work stays linear in a text's matches

_SPANS = "array<struct<start:int,kind:int,end:int,word:string>>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _chunks(items: Column) -> Column:
    """An array cut into arrays of ``CHUNK`` items; an empty one is one empty chunk."""
    last = F.floor(F.greatest(F.size(items) - 1, F.lit(0)) / CHUNK).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda c: F.slice(items, c * CHUNK + 1, F.lit(CHUNK)))


def _matches(text: Column, pattern: str, group: int, least: int, kind: str) -> Column:
    """All matches whose ``group`` has at least ``least`` characters, with their spans in code points."""
    regex = F.lit(pattern)
    found = F.regexp_extract_all(text, regex, F.lit(0))
    lengths = F.transform(F.regexp_extract_all(text, regex, F.lit(group)) if group else found, F.char_length)
    pieces = F.arrays_zip(
        F.transform(F.slice(F.split(text, pattern), 1, F.greatest(F.size(found), F.lit(0))), F.char_length).alias("gap"),
        found.alias("word"),
        lengths.alias("counted"),
    )

    def step(done: Column, piece: Column) -> Column:
        begin = done["at"] + piece["gap"]
        end = begin + F.char_length(piece["word"])
        span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), piece["word"].alias("word"))
        spans = F.when(piece["counted"] >= least, F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    def chunk_step(done: Column, chunk: Column) -> Column:
        start = F.struct(done["at"].alias("at"), F.array().cast(_SPANS).alias("spans"))
        add = lambda made: F.struct(made["at"].alias("at"), F.concat(done["parts"], F.array(made["spans"])).alias("parts"))
        return _let(F.aggregate(chunk, start, step), add)

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPANS}>").alias("parts"))
    spans = _let(pieces, lambda all_: F.aggregate(_chunks(all_), start, chunk_step, lambda done: F.flatten(done["parts"])))
    return F.when(F.regexp_like(text, regex), spans).otherwise(F.array().cast(_SPANS))


def _pairs(strings: Column) -> Column:
    """Every two neighbouring characters of each string."""
    return F.flatten(F.transform(strings, lambda s: F.transform(F.sequence(F.lit(1), F.char_length(s) - 1), lambda i: F.substring(s, i, 2))))


def train_ratios(documents: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> list[float]:
    """Log-likelihood ratios of each character following another: random strings over identifiers.

    Labelled samples come from about ``sample_texts`` texts, chosen by a hash of their ids: strings that a
    pattern marks as secret are random, words of eight letters and more that
    none touches are ordinary.  A character seldom seen after another is
    judged by how common it is at all; without any sample a class is uniform.
    Only the table of character pairs reaches the driver.
    """
    sample = documents.select("doc_id", "text").where("text IS NOT NULL")
    share = min(1.0, sample_texts / max(1, sample.count()))
    sample = sample.where(F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1 << 30)) < int(share * (1 << 30)))
    bare = reduce(lambda text, p: F.regexp_replace(text, p[1], " "), PATTERNS, F.col("text"))
    secret = F.concat(*(F.regexp_extract_all("text", F.lit(p), F.lit(group)) for _, p, group, _ in PATTERNS))
    secret = F.filter(secret, lambda s: F.char_length(s) >= 16)
    ordinary = F.regexp_extract_all(bare, F.lit(r"\b[A-Za-z_-]{8,}\b"), F.lit(0))
    labelled = sample.select(F.explode(_pairs(secret)).alias("pair"), F.lit(1).alias("random")).unionByName(
        sample.select(F.explode(_pairs(ordinary)).alias("pair"), F.lit(0).alias("random"))
    )
    counts = {(r["pair"], r["random"]): r["n"] for r in labelled.groupBy("pair", "random").agg(F.count("*").alias("n")).collect()}
    logs = []
    for label in (1, 0):
        seen = {c: sum(counts.get((a + c, label), 0) for a in ALPHABET) + 0.1 for c in ALPHABET}
        share = {c: n / sum(seen.values()) for c, n in seen.items()}
        for first in ALPHABET:
            total = sum(counts.get((first + c, label), 0) for c in ALPHABET) + BACK_OFF
            logs.append([math.log((counts.get((first + c, label), 0) + BACK_OFF * share[c]) / total) for c in ALPHABET])
    random, ordinary = logs[: len(ALPHABET)], logs[len(ALPHABET) :]
    return [r - o for row, other in zip(random, ordinary) for r, o in zip(row, other)]


def _randomness(letters: Column, ratios: Column) -> Column:
    """Mean log-likelihood ratio over the neighbouring characters of a string, given as an array."""
    codes = F.transform(letters, lambda c: F.call_function("instr", F.lit(ALPHABET), c) - 1)

    def mean(codes: Column) -> Column:
        steps = F.sequence(F.lit(1), F.size(codes) - 1)
        ratio = lambda i: F.get(ratios, F.get(codes, i - 1) * len(ALPHABET) + F.get(codes, i))
        return F.aggregate(steps, F.lit(0.0), lambda sum_, i: sum_ + ratio(i)) / F.size(steps)

    return _let(codes, mean)


def find_secrets(documents: DataFrame, least_ratio: float = LEAST_RATIO, sample_texts: int = SAMPLE_TEXTS) -> DataFrame:
    """Secrets of every document: ``doc_id`` and ``found``, an array of (start, kind, end).

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.
    Positions are code points, the end exclusive, and spans are sorted.  Kinds
    are positions in ``KINDS``.  A random string is left out where it meets a
    pattern's span.  NULL and empty texts have none; repeated rows get a row each.
    """
    ratios = F.from_json(F.lit(json.dumps(train_ratios(documents, sample_texts))), "array<double>")
    text = F.coalesce(F.col("text"), F.lit(""))
    base = F.array_sort(F.concat(*(_matches(text, pattern, group, least, kind) for kind, pattern, group, least in PATTERNS)))
    drawn = _matches(text, CANDIDATE, 0, 20, "random")
    # Spans are looked up by stretches of their sorted list, each with the characters it lies in.
    bounds = lambda part: F.struct(F.get(part, F.lit(0))["start"].alias("low"), F.array_max(F.transform(part, lambda s: s["end"])).alias("high"), part.alias("spans"))
    found = documents.select(F.col("doc_id").cast("long"), base.alias("base"), drawn.alias("drawn"))
    meets = lambda s, low, high: (low < s["end"]) & (s["start"] < high)
    drawn_at_random = lambda letters: (F.size(F.array_distinct(letters)) >= LEAST_CHARACTERS) & (_randomness(letters, ratios) >= least_ratio)

    def apart(parts: Column) -> Column:
        taken = lambda s: F.exists(parts, lambda p: meets(s, p["low"], p["high"]) & F.exists(p["spans"], lambda b: meets(s, b["start"], b["end"])))
        return F.filter("drawn", lambda s: ~F.coalesce(taken(s), F.lit(False)))

    free = _let(F.transform(_chunks(F.col("base")), bounds), apart)
    random = F.filter(free, lambda s: _let(F.split(s["word"], F.lit("")), drawn_at_random))
    spans = F.transform(F.concat("base", random), lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    return found.select("doc_id", F.array_sort(spans).alias("found"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def secret_report(documents: DataFrame) -> DataFrame:
    """Per document: findings per pattern, a digest of the patterns' spans, and all spans as text."""
    base = F.filter("found", lambda s: s["kind"] < KINDS.index("random"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return find_secrets(documents).select(
        "doc_id", *map(count, ("assign", "access", "hex")), F.sha2(spans_text(base), 256).alias("base_sha256"),
        spans_text(F.col("found")).alias("spans"),
    )
