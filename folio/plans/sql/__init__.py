"""Reference SQL, one file per query, stating what the query returns.

The statements are plain SQL over views named after the tables and serve
as independent checks of the Spark jobs (tests run them on DuckDB).
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The statement for ``name``. ``{stop_words}`` and ``{spark_stop_words}``
    stand for the two English stop lists, as SQL list literals."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    from folio.operators.stop_words import ENGLISH_STOP_WORDS_318, SPARK_ENGLISH_STOP_WORDS

    for name, words in (("{stop_words}", ENGLISH_STOP_WORDS_318), ("{spark_stop_words}", SPARK_ENGLISH_STOP_WORDS)):
        if name in text:
            literal = ", ".join("'" + w.replace("'", "''") + "'" for w in words)
            text = text.replace(name, f"[{literal}]")
    return text


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
