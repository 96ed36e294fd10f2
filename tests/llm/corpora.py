"""Helpers for building small test corpora. All words, sites and languages are synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = {
    "aa": "ka ki ku ta to na ni ma mo ra ri yo",
    "bb": "sch ung ein ber lich ver ge keit st en ü ß",
    "cc": "eau ou que ment ier é è ai on eux elle ç",
    "dd": "при во ска ни ет ов ра то ль ще да жи",
    "ee": "ción ado os as ll ñ ez mi ja ue do rr",
    "ff": "th ing wh ed sh ly ea ble nd of tch ow",
    "gg": "ää kk ss yö lla nen uu vat hd tt oi mm",
    "hh": "cz sz ów rz prz ył ść dz wy ię ąc żn",
}
LANGUAGES = tuple(_SYLLABLES)


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    syllables = _SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def split_into_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_documents_df(spark, rows) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded_rows = [
        (*row, "aa", "site")[:4] if len(row) == 2 else (*row, "site")[:4]
        for row in rows
    ]
    return create_df(
        spark,
        [(*row, row[1] and len(row[1]) or None) for row in padded_rows],
        DOCUMENTS_SCHEMA,
    )


def add_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add dummy columns whose names collide with those used by the operator under test."""
    return df.withColumns({name: F.lit("extra") for name in column_names.split()})


def uses_python_workers(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|InArrow", plan))
