"""Synthetic labelled sentences to bootstrap a span model until annotated documents are available.

The labels encode a conservative policy: a value in an unambiguous card, phone or address format is
PII unless its context indicates otherwise, even with an invalid check digit. A value in an
ambiguous format is PII only if its context indicates so.
"""

from __future__ import annotations

import itertools
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Each placeholder in a template or context is replaced by a random value from its list. Word
# lengths vary so that the trees can't distinguish templates by length.
_PLACEHOLDER_VALUES = {
    "#": list(string.digits),
    "^": list("0123456789abcdef"),
    "~": "a e i o u n r s t l ma ko vin berg".split(),
}

_UNAMBIGUOUS_TEMPLATES = {
    "email": [
        "~~~~.~~~@~~~~~.example",
        "~~~~~ [at] ~~~~~~ [dot] example",
        "~~~.~~~~~(at)~~~~.example",
        "~~~~## at ~~~~~ dot example",
        "~~~~~~ @ ~~~~~.test",
    ],
    "ip": ["1#.##.1##.#", "2001:db8::^^^^:^^^", "2001:db8:^^^^:^^:^^^^:^^^:^^^^:^^^^"],
    "card": [
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ],
    "phone": [
        "+1 (###) 555-####",
        "(###) 555-####",
        "###-555-####",
        "###.555.####",
        "(##) #####-####",
    ],
}
_AMBIGUOUS_TEMPLATES = {
    "email": ["~~~~~ at ~~~~~~.example", "~~~ at ~~~.~~~~~.test"],
    "ip": [],
    "card": ["###############", "##############", "####.####.####.####"],
    "phone": ["###555####", "### 555 ####", "0## #### ####"],
}
_NON_PII_TEMPLATES = [
    "##",
    "####",
    "#######",
    "#############",
    "######################",
    "20##-0#-1#",
    "19##-20##",
    "## ## ## ## ## ## ## ##",
    "### ### ### ###",
    "1#:3#:0#",
    "978-#-##-######-#",
    "#.#.3##.####",
    "##.#.#####.###",
    "0.################",
    "#" * 40,
    "#" * 90,
    "~~~::^^^",
    "^^^^^^^^-^^^^-^^^^-^^^^-^^^^^^^^^^^^",
    "^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^",
    "^^^c################e^^^^^",
    "################f^^^^^^^",
]

_NEUTRAL_CONTEXTS = [
    "{}",
    "~~~~ ~~ {} ~~~ ~~~~~.",
    "~~~~~~. {}, ~~~",
    "~~ | {} | ~~~",
    "~~~ ({})!",
]
_PII_CONTEXTS = {
    "email": ["Write to {} today.", "Email: {}", "contact ~~~~, {}"],
    "ip": ["Login from client {} failed.", "IP: {}", "my address is {}"],
    "card": ["Visa {} ~~~~", "my card number is {}.", "Credit card: {} 0#/3#"],
    "phone": ["Call me on {} after six.", "Tel: {}", "mobile {}, ~~~~"],
}
_NON_PII_CONTEXTS = [
    "Order {} has shipped.",
    "Serial no. {}",
    "tracking: {} ~~~",
    "Invoice {}.",
]


def generate_example_documents(spark: SparkSession, variants: int = 12) -> DataFrame:
    """Generate ``variants`` documents per case, with ``doc_id``, ``text`` and true ``spans``."""
    cases = _build_cases()
    case_array = F.split(F.lit("\n".join(map("\t".join, cases))), "\n")
    case = F.split(F.get(case_array, (F.col("id") % len(cases)).cast("int")), "\t")
    examples_df = spark.range(len(cases) * variants).select(
        F.col("id").alias("doc_id"),
        case[0].alias("kind"),
        *(
            _fill_template(case[n], n).alias(name)
            for n, name in enumerate(("before", "value", "after"), 1)
        ),
    )
    start = F.length("before").cast("long")
    span = F.struct(
        "kind", start.alias("start"), (start + F.length("value")).alias("end")
    )
    return examples_df.select(
        "doc_id",
        F.concat("before", "value", "after").alias("text"),
        F.when(F.col("kind") != "", F.array(span)).alias("spans"),
    )


def _build_cases() -> list[tuple[str, str, str, str]]:
    """Return ``(kind, prefix, value, suffix)`` template tuples; ``kind`` is empty for non-PII."""
    groups = [("", _NON_PII_TEMPLATES, _NEUTRAL_CONTEXTS + _NON_PII_CONTEXTS[:1])]
    for kind, pii_contexts in _PII_CONTEXTS.items():
        unambiguous = _UNAMBIGUOUS_TEMPLATES[kind]
        ambiguous = _AMBIGUOUS_TEMPLATES[kind]
        groups += [
            (kind, unambiguous + ambiguous, pii_contexts),
            (kind, unambiguous, _NEUTRAL_CONTEXTS),
            (kind if kind in ("email", "ip") else "", unambiguous, _NON_PII_CONTEXTS),
            ("", ambiguous, _NEUTRAL_CONTEXTS + _NON_PII_CONTEXTS),
            ("", _NON_PII_TEMPLATES[:9], pii_contexts[:1]),
        ]
    return [
        (kind, context.partition("{}")[0], template, context.partition("{}")[2])
        for kind, templates, contexts in groups
        for template, context in itertools.product(templates, contexts)
    ]


def _fill_template(template: Column, salt: int) -> Column:
    def fill_placeholder(char: Column, index: Column) -> Column:
        hash_value = F.hash("id", index, F.lit(salt))
        replacements = (
            F.when(
                char == placeholder,
                F.get(F.lit(choices), F.pmod(hash_value, len(choices))),
            )
            for placeholder, choices in _PLACEHOLDER_VALUES.items()
        )
        return F.coalesce(*replacements, char)

    return F.array_join(F.transform(F.split(template, ""), fill_placeholder), "")
