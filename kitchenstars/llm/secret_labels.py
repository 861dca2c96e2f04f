"""Build labelled secret findings for a corpus that has not been manually reviewed.

Heuristics label the unambiguous findings in the corpus. Synthetic credentials and hard negatives
cover formats that the heuristics miss. Manually reviewed findings with the same schema can
supplement or replace both.
"""

from __future__ import annotations

import re
import string
from random import Random
from uuid import UUID

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from kitchenstars.llm.secret_rules import Finding, find_all
from kitchenstars.llm.tasks import map_texts

TEXT_FIELDS = ("kind", "before", "value", "after")
FINDING_SCHEMA = pa.schema(
    dict.fromkeys(TEXT_FIELDS, pa.string()) | {"secret": pa.bool_()}
)
FINDINGS_DDL = "array<struct<kind string, before string, value string, after string, secret boolean>>"
# Plain words, numbers such as dates and versions, and host names with or without a path.
BENIGN_PATTERN = re.compile(
    r"[^\W\d_]+\W*|[\d\W]+|[\w/.-]+\.(?:com|net|org|edu|gov)\b.*", re.IGNORECASE
)

ALPHANUMERIC = string.ascii_letters + string.digits
# Publicly documented prefixes of common service tokens.
TOKEN_PREFIXES = (
    "ghp_",
    "glpat-",
    "xoxb-",
    "sk_live_",
    "sk-",
    "AIza",
    "hf_",
    "npm_",
    "eyJ",
)
# Config keys that hold credentials, and some that do not.
SECRET_NAMES = ("pwd", "pass", "auth", "credential", "access_key", "password", "token")
NON_SECRET_NAMES = (
    "name",
    "path",
    "id",
    "version",
    "host",
    "title",
    "format",
    "author",
    "note",
)
CHECKSUM_NAMES = ("commit ", "sha256:", "md5: ", "checksum = ", "etag: ")
PLACEHOLDERS = (
    "change_%s",
    "your_%s_here",
    "xxxxxxxx%s",
    "${%s_key}",
    "[redacted%s]",
    "<my-%s>",
)


def build_labelled_findings(
    documents: DataFrame, num_synthetic: int = 5000
) -> DataFrame:
    """Return ``kind``, ``before``, ``value``, ``after`` and ``secret`` for unambiguous findings.

    Findings come from each document's full ``text`` and from ``num_synthetic`` synthetic snippets.
    """
    spark = documents.sparkSession
    labelled = documents.select(
        map_texts(spark, _label_by_rule, None, FINDINGS_DDL).alias("found")
    )
    return labelled.select(inline("found")).union(
        generate_synthetic_findings(spark, num_synthetic)
    )


def generate_synthetic_findings(
    spark: SparkSession, num_snippets: int, seed: int = 0
) -> DataFrame:
    """Return labelled findings from random snippets, half of which contain a fake credential."""
    rng, texts, secrets = Random(seed), [], []
    for i in range(num_snippets):
        line, secret = (
            _generate_credential(rng) if i % 2 else (_generate_hard_negative(rng), None)
        )
        texts.append(
            rng.choice(" \n")
            .join([_random_prose(rng), line, _random_prose(rng)])
            .strip()
        )
        secrets.append(secret)
    rows = [
        _finding_to_row(
            finding,
            secret is not None and (secret in finding.value or finding.value in secret),
        )
        for findings, secret in zip(find_all(pa.array(texts, pa.string())), secrets)
        for finding in findings
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, FINDING_SCHEMA))


def _finding_to_row(finding: Finding, is_secret: bool) -> dict[str, str | bool]:
    return {name: getattr(finding, name, is_secret) for name in FINDING_SCHEMA.names}


def _label_by_rule(_: None, texts: pa.Array) -> pa.Array:
    rows = [
        [
            _finding_to_row(finding, label)
            for finding in findings
            if (label := _infer_label(finding)) is not None
        ]
        for findings in find_all(texts)
    ]
    return pa.array(rows, pa.list_(pa.struct(FINDING_SCHEMA)))


def _infer_label(finding: Finding) -> bool | None:
    if finding.kind == "login":
        return None
    in_email_address = finding.before.endswith("@") or finding.after.startswith("@")
    if in_email_address or BENIGN_PATTERN.fullmatch(finding.value):
        return False
    return True if finding.kind in ("assign", "access") else None


def _random_string(rng: Random, alphabet: str, min_length: int, max_length: int) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))


def _random_words(rng: Random, min_words: int, max_words: int) -> list[str]:
    def random_syllable() -> str:
        return _random_string(rng, "bcdfghhllmnnprrssttvw", 1, 2) + _random_string(
            rng, "aaeeeiiou", 1, 1
        )

    count = rng.randint(min_words, max_words)
    return [
        "".join(random_syllable() for _ in range(rng.randint(1, 3)))
        for _ in range(count)
    ]


def _random_prose(rng: Random) -> str:
    suffixes = ["", "", "", ",", ".", "é"]
    return " ".join(word + rng.choice(suffixes) for word in _random_words(rng, 0, 5))


def _random_assignment(rng: Random, names: tuple[str, ...], value: str) -> str:
    name = rng.choice([str, str.upper])(
        "_".join([*_random_words(rng, 0, 1), rng.choice(names)])
    )
    templates = ['{} = "{}"', "{}={}", "{}: {}", '"{}": "{}",', "{}='{}'"]
    return rng.choice(templates).format(name, value)


def _generate_credential(rng: Random) -> tuple[str, str]:
    """Return a line containing a random credential, along with the credential itself."""
    key = _random_string(rng, ALPHANUMERIC + rng.choice(["", "+/", "-_"]), 20, 48)
    token = rng.choice(TOKEN_PREFIXES) + key
    password = _random_string(rng, ALPHANUMERIC + "!#$%*", 10, 20)
    user, host = _random_words(rng, 2, 2)
    scheme = rng.choice(["https", "postgres", "mysql", "redis", "ftp"])
    return rng.choice(
        [
            (token, token),
            (_random_assignment(rng, SECRET_NAMES + NON_SECRET_NAMES, token), token),
            (_random_assignment(rng, SECRET_NAMES, key), key),
            (_random_assignment(rng, SECRET_NAMES, password), password),
            (f"Authorization: {rng.choice(['Bearer', 'Basic'])} {key}", key),
            (f"{scheme}://{user}:{password}@{host}.example.org/", password),
        ]
    )


def _generate_hard_negative(rng: Random) -> str:
    """Return a line that resembles a credential but contains no secret."""
    words = _random_words(rng, 3, 5)
    number = rng.randrange(10 ** rng.randint(1, 5))
    value = rng.choice(
        [
            "".join(words[:2]) + rng.choice(["", ".", "!"]),
            words[0]
            + "".join(map(str.title, words[1:]))
            + rng.choice(["", str(number)]),
            rng.choice([str, str.upper])(rng.choice("_-.").join([*words, str(number)])),
            f"/{'/'.join(words)}{number}.{rng.choice(['txt', 'html', 'py', 'tar.gz'])}",
            f"https://{words[0]}.example.com/{words[1]}/{number}?{words[2]}={words[0]}",
            f"{words[0]}{words[1]}.{number}@{words[2]}{number % 10}.example.net",
            "-".join(_random_string(rng, string.digits, 2, 4) for _ in words),
            f"{words[0].title()}-{number % 10}.{number % 7}.{number}",
            str(UUID(int=rng.getrandbits(128), version=4)),
        ]
    )
    checksum = rng.choice(CHECKSUM_NAMES) + _random_string(
        rng, "0123456789abcdef", 32, 64
    )
    placeholder = rng.choice([str, str.upper])(rng.choice(PLACEHOLDERS) % words[0])
    assignments = _random_assignment(rng, NON_SECRET_NAMES, value), _random_assignment(
        rng, SECRET_NAMES, placeholder
    )
    return rng.choices([value, *assignments, checksum], [5, 5, 1, 1])[0]
