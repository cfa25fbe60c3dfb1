"""Licence detection by canonical text digest, using only built-in DataFrame functions.

Following the SPDX matching guidelines, texts that differ only in case, punctuation, whitespace,
copyright statements, holder names or equivalent spellings have the same canonical text. Any other
change, such as an added "not", produces a different digest, so matching is exact rather than fuzzy.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terracetalk.llm.known_licences import LONG_LICENCE_DIGESTS, iter_licence_texts
from terracetalk.operators.joins import broadcast_if_small
from terracetalk.sources.literals import create_literal_df
from terracetalk.storage.scratch import store

# Maps equivalent spellings (or their stems) in licence texts to a canonical form.
EQUIVALENT_SPELLINGS: Mapping[str, str] = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labell": "label",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practis": "practic",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Keywords that indicate licence terms and end a copyright holder's name even without a full stop.
TERM_WORDS = (
    *(
        "all",
        "cc",
        "commercial",
        "confidential",
        "distributed",
        "everyone",
        "except",
        "forbidden",
    ),
    *(
        "gpl",
        "licenced",
        "licensed",
        "no",
        "non",
        "noncommercial",
        "not",
        "only",
        "permission",
    ),
    *(
        "private",
        "prohibited",
        "proprietary",
        "redistribution",
        "released",
        "restricted",
        "some",
    ),
    *("spdx", "this", "under", "use"),
)
# Lower-case words allowed in a holder's name, and abbreviations whose full stop does not end it.
HOLDER_NAME_WORDS = (
    *(
        "affiliates",
        "al",
        "and",
        "authors",
        "by",
        "contributors",
        "de",
        "der",
        "developers",
        "et",
    ),
    *(
        "for",
        "individual",
        "its",
        "of",
        "other",
        "others",
        "project",
        "team",
        "the",
        "van",
        "von",
    ),
)
ABBREVIATIONS = ("Co", "Corp", "Dr", "Inc", "Jr", "Ltd")


def _build_copyright_pattern() -> str:
    """Build a regex for a copyright statement at the start of a line or after a licence title.

    The match includes the years and holder. Group 1 captures the title and group 2 a trailing "all
    rights reserved". The holder is up to two words in any case, plus any further words that look
    like part of a name. Other words are not matched, so terms on the same line are preserved.
    """
    title = r"([\w -]{0,30}(?i:licen[cs]e)(?: \(\w{1,8}\))?)??[^\p{L}\p{N}\n]{0,16}?"
    marker = (
        r"(?=(?i:copyright[ \t:]{0,8}(?:\(c\)|©|[\[<{]|\d{4})|©|\(c\)[ \t]{0,8}\d{4}))"
    )
    symbols_and_years = r"(?:(?i:copyright|\(c\)|present\b)|[-–©\d:,. \t]++){1,16}+"
    not_term_word = (
        rf"(?![^\p{{L}}\s]*+(?i:{'|'.join(TERM_WORDS)}|(?:\w++ )?licen[cs]e)\b)"
    )
    abbreviations = "|".join(ABBREVIATIONS)
    word = r"(?:[\[<{][\w ]{1,30}[\]>}]|[^\s.;]++(?:\.[^\s.;]++){0,8})"
    word = rf"{not_term_word}{word}(?:(?<=\W\p{{Lu}}|{abbreviations})\.)?[ \t]*+"
    name_lookahead = (
        rf"(?=[^\p{{Ll}}\p{{Lo}}]|[^\s@:]*+[@:]|(?:{'|'.join(HOLDER_NAME_WORDS)})\b)"
    )
    holder = rf"(?:{word}){{0,2}}+(?:{name_lookahead}{word}){{0,24}}+[.;]?[ \t]*+"
    return (
        rf"(?dm)^{title}{marker}{symbols_and_years}{holder}((?i:all rights reserved))?"
    )


_COPYRIGHT_PATTERN = _build_copyright_pattern()
# Matches the parts of the BSD and MIT disclaimers that may contain the holder's name.
_HOLDER_CLAUSE_PATTERN = (
    "(thenameof|isprovidedby|innoeventshall).{1,80}?(northenames|asisand|beliablefor)"
)
_ALL_RIGHTS_RESERVED = "allrightsreserved"


def scan_licences(documents: DataFrame, known_digests: DataFrame) -> DataFrame:
    """Match each document's full ``text``, and each of its lines, against ``known_digests``.

    Return one row per document with its ``doc_id``, the ``digest`` of its canonical text, the
    ``licence`` matching the full text (or null), and ``notices``, a sorted array of the licences
    declared by individual lines.

    Null text is treated as empty and matches nothing. Rows are deduplicated on ``doc_id`` (which
    may be null) and canonical text; other columns are ignored. If several licences share a digest,
    the first by name is reported. Long texts are not truncated.
    """
    lookup = store(
        known_digests.groupBy("digest").agg(F.min("licence")).toDF("sought", "name")
    )
    normalised = documents.select(
        "doc_id", _normalise_lines(F.col("text")).alias("lines")
    )
    # F.inline acts as a plan barrier, so only the digests are passed downstream, not the texts.
    digests = F.struct(
        _text_digest(F.col("lines")).alias("digest"),
        F.transform(F.split(_normalise_spelling(F.col("lines")), "\n+"), _digest).alias(
            "of_lines"
        ),
    )
    exploded = normalised.select("doc_id", F.inline(F.array(digests))).select(
        "doc_id",
        "digest",
        F.posexplode(F.array_prepend("of_lines", F.col("digest"))).alias(
            "part", "sought"
        ),
    )
    is_full_text = F.col("part") == 0
    licence_name = F.col("name")
    return (
        exploded.join(broadcast_if_small(lookup), "sought", "left")
        .groupBy("doc_id", "digest")
        .agg(
            F.array_min(F.collect_set(F.when(is_full_text, licence_name))).alias(
                "licence"
            ),
            F.sort_array(F.collect_set(F.when(~is_full_text, licence_name))).alias(
                "notices"
            ),
        )
    )


def compute_licence_digests(texts: DataFrame) -> DataFrame:
    """Return ``licence`` and ``digest`` for each ``text`` that is non-empty after normalisation."""
    normalised = texts.select("licence", _normalise_lines(F.col("text")).alias("lines"))
    non_empty = normalised.filter(F.col("lines").rlike("[^\n]"))
    return non_empty.select("licence", _text_digest(F.col("lines")).alias("digest"))


def load_common_licences(spark: SparkSession) -> DataFrame:
    """Load the digests of widely used licences and their one-line notices."""
    texts = create_literal_df(
        spark, iter_licence_texts(), "licence string, text string"
    )
    digests = create_literal_df(
        spark, LONG_LICENCE_DIGESTS, "licence string, digest string"
    )
    return compute_licence_digests(texts).unionByName(digests)


def load_licences_from_folder(spark: SparkSession, path: str) -> DataFrame:
    """Compute digests for a folder of files named after their licences, such as the SPDX list."""
    licence_name = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    files = spark.read.text(path, wholetext=True)
    return compute_licence_digests(
        files.select(licence_name.alias("licence"), F.col("value").alias("text"))
    )


def _normalise_lines(text: Column) -> Column:
    """Strip copyright statements, lower-case, and keep only letters, digits and line breaks."""
    text = _apply_replacements(F.coalesce(text, F.lit("")), {"\r": "\n", "&": "and"})
    text = F.lower(F.regexp_replace(text, _COPYRIGHT_PATTERN, "$1\n$2\n"))
    return F.regexp_replace(
        _apply_replacements(text, {" ": ""}), r"[^a-z\p{L}\p{N}\n]+", ""
    )


def _normalise_spelling(text: Column) -> Column:
    spellings = {
        old.replace(" ", ""): new.replace(" ", "")
        for old, new in EQUIVALENT_SPELLINGS.items()
    }
    return _apply_replacements(text, spellings)


def _apply_replacements(text: Column, replacements: Mapping[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _text_digest(lines: Column) -> Column:
    """Hash the text, ignoring line breaks and "all rights reserved" (unless it is the whole text)."""
    text = _apply_replacements(lines, {"\n": ""})
    terms = _apply_replacements(text, {_ALL_RIGHTS_RESERVED: ""})
    without_holders = F.regexp_replace(terms, _HOLDER_CLAUSE_PATTERN, "$1$2")
    terms = F.when(text.contains("beliablefor"), without_holders).otherwise(terms)
    # Normalise spelling last, because a variant may be split across a line break.
    return _digest(
        _normalise_spelling(F.when(text == _ALL_RIGHTS_RESERVED, text).otherwise(terms))
    )


def _digest(canonical: Column) -> Column:
    return F.sha2(canonical, 256)
