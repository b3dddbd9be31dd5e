"""Synthetic labelled sentences for training the PII model when no labelled data is available.

All values are generated from masks in which `#` is a digit, `%` a hexadecimal digit,
`~` a lowercase letter, `^` an uppercase letter or digit and `*` any letter or digit.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_ALPHABETS = {
    "#": string.digits,
    "%": string.digits + "abcdef",
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}
_NEUTRAL_TEMPLATES = (
    "{}",
    "and then {} was seen",
    "see {}.",
    "das war {} und",
    "de la {}, que",
)
_PHONE_MASKS = (
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "0## #### ####",
    "0# ## ## ## ##",
    "0###/#######",
)
_KEY_MASKS = (
    "AKIA" + "^" * 16,
    "ghp_" + "*" * 36,
    "sk-" + "*" * 32,
    "xoxb-##########-" + "*" * 24,
    "AIza" + "*" * 35,
)
_HASH_MASKS = ("%" * 18, "%" * 24, "%" * 32, "%" * 40, "%" * 64)
_NUMBER_MASKS = ("#######", "#########", "##########", "############", "#" * 16)

# Each entry is (PII kind, value masks, sentence templates). The kind is empty for negative examples.
_EXAMPLE_SPECS = (
    ("local_phone", _PHONE_MASKS, _NEUTRAL_TEMPLATES),
    (
        "local_phone",
        (*_PHONE_MASKS, "##########", "###-####"),
        ("Call {} today", "Phone: {}", "tel. {}", "reach me on {}"),
    ),
    ("national_id", ("###-##-####", "###.###.###-##"), _NEUTRAL_TEMPLATES),
    (
        "national_id",
        ("###-##-####", "#########", "### ## ####"),
        ("SSN: {}", "social security no. {}", "passport {}"),
    ),
    (
        "account",
        ("DE## #### #### #### #### ##", "GB## WEST #### #### #### ##", "FR" + "#" * 25),
        (*_NEUTRAL_TEMPLATES, "IBAN: {}"),
    ),
    (
        "account",
        ("#### #### #### ####", "####.####.####.####", "#" * 16, "#" * 11),
        ("my card {}", "account no. {}"),
    ),
    (
        "ipv6",
        ("2001:db8" + ":%%%%" * 6, "2001:db8::%%%%:%%", "fe80::%%%:%%%%:%%%%"),
        (*_NEUTRAL_TEMPLATES, "IP {}"),
    ),
    (
        "spelled_email",
        (
            "~~~~~ [at] ~~~~~~ [dot] com",
            "~~~.~~~~(at)~~~~.org",
            "~~~~## AT ~~~~~ DOT net",
        ),
        _NEUTRAL_TEMPLATES,
    ),
    ("spelled_email", ("~~~~~~ @ ~~~~~.com",), ("write to {}", "email {} now")),
    ("secret", _KEY_MASKS, _NEUTRAL_TEMPLATES),
    (
        "secret",
        (*_KEY_MASKS, *_HASH_MASKS, "*" * 12, "*" * 28, "~~~~~~##", "~~~~!~~~#"),
        (
            'token = "{}"',
            "password={} and",
            "api_key: {}",
            "secret = '{}'",
            "Password: {}",
            "Bearer {}",
        ),
    ),
    (
        "",
        (
            "20##-0#-1#",
            "19##-20##",
            "1#/0#/19##",
            "2#.0#.20##",
            "20##-0#-2# 1#",
            "1#:3#:4#",
        ),
        (*_NEUTRAL_TEMPLATES, "Date: {}"),
    ),
    (
        "",
        (
            "# ### ###",
            "###.###.###",
            "## ### ### ###",
            "#.#########",
            "###.######",
            *_NUMBER_MASKS,
        ),
        _NEUTRAL_TEMPLATES,
    ),
    (
        "",
        ("# ### ###", "### ### ###", *_NUMBER_MASKS),
        ("about {} people", "{} bytes", "Total: {}", "costs {} EUR"),
    ),
    (
        "",
        (
            "# # # # # # # #",
            "## ## ## ## ## ##",
            "978-#-###-#####-#",
            "1#.#.#####.####",
        ),
        _NEUTRAL_TEMPLATES,
    ),
    (
        "",
        (
            "###-#######-#######",
            "978-#-###-#####-#",
            "###-###-####",
            "###-##-####",
            *_NUMBER_MASKS,
        ),
        (
            "Order {} has shipped",
            "invoice no. {}",
            "ISBN {}",
            "tracking: {}",
            "part {} fits",
        ),
    ),
    (
        "",
        (*_HASH_MASKS, "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%"),
        (*_NEUTRAL_TEMPLATES, "commit {}", "sha256: {}", "checksum={}"),
    ),
    (
        "",
        ("~~~~~-~~~~-~~~~~~~-20##", "~~~~~~_~~~~~~~~_~~~~#", "~~~~~~~~~~~~~~~~~~~~#"),
        _NEUTRAL_TEMPLATES,
    ),
    (
        "",
        ("~~~~~~", "~~~~~~~~~~", "~~~~~.~~~~~", "~~~~-~~~~~", "~~~~~~##", "#.##.##"),
        (
            "Note: {} is",
            'class="{}"',
            "name={}",
            "he said: {}",
            "mode = {}",
            "version: {}",
        ),
    ),
    ("", ("~~~~~~", "~~~~~~~~"), ("the key: {} is", "Contact: {} team", "Account: {}")),
    ("", ("## @ ~~~~.~~~", "~~~~~ @ ~~~~~~.T"), ("x = {}", "sold {}")),
)


def generate_labelled_sentences(
    spark: SparkSession, num_variants: int = 12
) -> DataFrame:
    """Generate `num_variants` examples per mask and template pair, each with its `text` and PII `spans`."""
    cases = [
        "\t".join([kind, mask, *template.split("{}")])
        for kind, masks, templates in _EXAMPLE_SPECS
        for mask in masks
        for template in templates
    ]

    def sample_char(symbol: Column, index: Column) -> Column:
        alphabet = F.coalesce(
            *(
                F.when(symbol == placeholder, chars)
                for placeholder, chars in _ALPHABETS.items()
            ),
            symbol,
        )
        return F.substr(
            alphabet, F.pmod(F.hash("id", index), F.length(alphabet)) + 1, F.lit(1)
        )

    case_fields = F.split(
        F.split(F.lit("\n".join(cases)), "\n")[(F.col("id") % len(cases)).cast("int")],
        "\t",
    )
    cases_df = spark.range(len(cases) * num_variants, numPartitions=1).withColumn(
        "case", case_fields
    )
    kind, mask, prefix, suffix = (F.col("case")[i] for i in range(4))
    start = F.length(prefix)
    span = F.struct(
        kind.alias("kind"), start.alias("start"), (start + F.length(mask)).alias("end")
    )
    return cases_df.select(
        F.concat(
            prefix,
            F.array_join(F.transform(F.split(mask, ""), sample_char), ""),
            suffix,
        ).alias("text"),
        F.when(kind != "", F.array(span)).otherwise(F.array()).alias("spans"),
    )
