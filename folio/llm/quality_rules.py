"""Quality rules as a short-circuit cascade.

Every rule rejects some documents at some cost. Both are measured on a
sample, and the rules are tried in order of documents rejected per second,
so most bad documents leave after the cheap and decisive rules.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.common import WORD_GAP, filled, settle

_SYMBOLS = "#*$%&|<>"

# Conditions over the columns of `measure_text`; each is true for a document to drop.
RULES = {
    "symbols": "n_symbols * 5 > n_words",
    "shouting": r"regexp_count(text, r'!!|[?][?]|![?]') * 10 > n_words",
    "repeated_lines": r"n_dup_lines * 10 > size(split(text, r'\n')) * 3",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "capitals": r"regexp_count(text, r'\p{Lu}') * 2 > word_chars",
}


def measure_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, the text (null as empty) and its counts: ``n_words``,
    ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines``
    (lines with a word that equal an earlier line) and ``n_repeat_words``
    (words inside any three-word run that occurs at least twice).

    Runs are compared inside each row by sorting their hashes, so a long
    document costs n log n and nothing is shuffled.
    """
    words = docs.select(F.col(id_col), filled(text_col).alias("text")).withColumn(
        "words", F.array_remove(F.split("text", WORD_GAP), ""))
    runs = words.withColumn("runs", F.when(F.size("words") >= 3, F.slice(
        F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))),
        F.lit(1), F.size("words") - 2)))
    # Only rows with a repeated run go on to the sort.
    placed = runs.withColumn("placed", F.when(
        F.size(F.array_distinct("runs")) < F.size("runs"),
        F.sort_array(F.transform("runs", lambda h, i: F.struct(h.alias("run"), i.alias("at"))))))
    starts = placed.withColumn("starts", F.sort_array(F.transform(
        F.filter("placed", lambda p, i: (p["run"] == F.get("placed", i + 1)["run"])
                 | ((i > 0) & (p["run"] == F.get("placed", F.greatest(i - 1, F.lit(0)))["run"]))),
        lambda p: p["at"])))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return starts.withColumn("lines", lines).select(
        id_col, "text",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("text", " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", _SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.aggregate(
            F.transform("starts", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("starts", i + 1) - at, F.lit(3)))),
            F.lit(0), lambda total, n: total + n), F.lit(0)).cast("long").alias("n_repeat_words"))


def order_rules(measured: DataFrame, rules: Mapping[str, str], sample_rows: int = 2000) -> list[str]:
    """Rule names by documents rejected per second of work, best first, as
    measured on about ``sample_rows`` rows chosen by a hash of their text.
    The order decides the cost only, never which documents are kept."""
    total = measured.count()
    every = max(1, total // sample_rows)
    sample = settle(measured.filter(F.pmod(F.xxhash64("text"), F.lit(every)) == 0))

    def trial(rule: str) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(F.expr(rule))).first()[0]
        return time.perf_counter() - began, rejected

    idle = min(trial("length(text) < 0")[0] for _ in range(2))
    worth = {}
    for name, rule in rules.items():
        seconds, rejected = trial(rule)
        worth[name] = rejected / max(seconds - idle, 1e-3)
    return sorted(rules, key=lambda name: -worth[name])


def apply_rules(docs: DataFrame, rules: Mapping[str, str] = RULES, min_words: int = 50,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, the counts of :func:`measure_text`,
    ``base_failed`` (under ``min_words`` words, or over half of them in
    repeated runs), ``kept`` and ``rejected_by``, the first rule of the
    cascade that rejects it.

    Null and empty texts have no words and fail the base check. Repeated rows
    and null ids are judged like any other row.
    """
    measured = measure_text(docs, id_col, text_col)
    texts = docs.select(F.col(id_col), filled(text_col).alias("text"))
    order = order_rules(measure_text(texts, id_col), rules) if rules else []
    base = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    cascade = F.when(base, F.lit("base"))
    for name in order:
        cascade = cascade.when(F.expr(rules[name]), F.lit(name))
    return measured.withColumns({"base_failed": base, "rejected_by": cascade}).select(
        id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.col("rejected_by").isNull().alias("kept"), "rejected_by")
