"""Secret scan: values in texts that may be keys or passwords, with false positives removed by a random forest.

Every long run of letters, digits and signs of base64 is a candidate, and so is
every value that is assigned to a name or follows a word such as "password",
however short and whatever its signs. Most candidates are harmless: checksums,
identifiers, file names, plain words after a colon. A random forest tells them
from keys and passwords by the value itself and by what stands around it, and
learns to do so from labelled findings.
"""

from __future__ import annotations

import re

from pyspark.ml import PipelineModel
from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A value that is a candidate wherever it stands: so many letters, digits and signs of base64 in a row.
MIN_LENGTH = 16
VALUE = rf"[A-Za-z0-9_+/=-]{{{MIN_LENGTH},}}"
#: The same, unless it starts as an assigned value does; those are found by their assignment.
_FREE_VALUE = rf"""(?<![A-Za-z0-9_+/=-])(?<![=:]>?["']?)(?!=){VALUE}"""

#: Words that a secret follows, also in German, French and Spanish.
CREDENTIAL = (
    r"(?i)passw|passphrase|passcode|passe\b|pwd|secret|token|bearer|credential|auth(?!or)|login"
    r"|(?<![a-z])(?:api|access|private)?keys?(?![a-z])|(?<![a-z])pin(?![a-z])|kennwort|contrase|clave"
)
#: What may stand between such a word and the secret, and the end of a word that assigns the next one.
_LINK = r"(?i)^(?:is|was|ist|est|es|[-–—>]+)$"
_ASSIGNS = "[=:]>?$"

#: Assignments within a word: the name, the sign and the value.
_NAME = r"""(?:(?<![\w.-])[\w.-]++["'\]]*+)?[=:]++>?"""
#: A value in quotes; one that ends with the word or before the next assignment; and one that ends at any dividing sign.
_ASSIGNED = [
    rf"""{_NAME}(?:"[^"]++|'[^']++)""",
    rf"""{_NAME}(?!["'])(?:[^&;,]++|[&;,](?!["']?[\w.-]++["']?[=:]))++""",
    rf"""{_NAME}(?!["'])[^=:&;,@"']++""",
]

#: Neighbouring words are hashed into so many features.
NEIGHBOUR_FEATURES = 64

#: Words of labelled findings that count as a dictionary: the most frequent ones with so many letters.
DICTIONARY_WORDS = 200
DICTIONARY_LETTERS = 4

TREES = 40
DEPTH = 6
SEED = 7

#: Places where the kind of character changes: small letter, capital, digit, other.
_TRANSITIONS = "[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])|[^A-Za-z0-9](?=[A-Za-z0-9])"

_NUMBERS = [
    "n_chars", "transitions", "digit_share", "capital_share", "sign_share", "covered_share", "path_marks", "assigned", "named"
]


def _phrases(words: Column, quote: str) -> Column:
    """Assigned values of several words: each word that opens a quote, joined with those up to the one that closes it."""
    marked = F.filter(
        F.transform(words, lambda word, i: F.struct(i.alias("i"), word.alias("word"))),
        lambda found: F.contains(found["word"], F.lit(quote)),
    )
    spans = F.zip_with(
        marked,
        F.slice(marked, 2, F.size(marked) + 1),
        lambda first, last: F.struct(first["i"].alias("i"), first["word"].alias("word"), last["i"].alias("end")),
    )
    opening = F.filter(
        spans,
        lambda span: span["end"].isNotNull()
        & (
            span["word"].rlike(f"[=:]>?{quote}[^{quote}]*$")
            | (span["word"].rlike(f"^{quote}[^{quote}]*$") & _follows(words, span["i"]))
        ),
    )
    return F.transform(
        opening,
        lambda span: F.struct(
            span["i"].alias("i"),
            F.array_join(F.slice(words, span["i"] + 1, span["end"] - span["i"] + 1), " ").alias("word"),
            _follows(words, span["i"]).alias("follows"),
        ),
    )


def _follows(words: Column, i: Column) -> Column:
    """Whether the word at ``i`` comes after an assignment or a credential word."""
    before = F.get(words, i - 1)
    linked = before.rlike(_LINK) & F.get(words, i - 2).rlike(CREDENTIAL)
    return F.coalesce(before.rlike(_ASSIGNS) | before.rlike(CREDENTIAL) | linked, F.lit(False))


def _values(word: Column, follows: Column) -> Column:
    """The candidates in ``word``, each with the ``name`` it is assigned to (empty if that stands before the word)."""
    text = F.when(follows, F.concat(F.lit("="), word)).otherwise(word)

    def split(match: Column) -> Column:
        value = F.regexp_replace(match, r"""^[^=:]*+[=:]++>?["']?""", "")
        quoted = match.rlike(r"""^[^=:]*+[=:]++>?["']""")
        return F.struct(
            F.regexp_extract(match, "^[^=:]*+", 0).alias("name"),
            F.when(quoted, value).otherwise(F.regexp_replace(value, r"""[.,;)\]}"']++$""", "")).alias("value"),
        )

    quoted, whole, parts = (F.transform(F.regexp_extract_all(text, F.lit(pattern), 0), split) for pattern in _ASSIGNED)
    free = F.transform(
        F.regexp_extract_all(text, F.lit(_FREE_VALUE), 0), lambda run: F.struct(F.lit("").alias("name"), run.alias("value"))
    )
    phrase = F.contains(word, F.lit(" "))
    found = F.when(phrase, F.filter(quoted, lambda x: F.contains(x["value"], F.lit(" ")))).otherwise(
        F.concat(quoted, whole, F.array_except(parts, whole), free)
    )
    return F.filter(found, lambda x: x["value"] != "")


def candidates(docs: DataFrame, kept: dict[str, Column], text_column: str = "text") -> DataFrame:
    """One row per candidate value: the columns ``kept``, ``word_index``, ``word``, ``value`` and what stands around it.

    ``neighbours`` are the words around it, and ``lead`` is the name that it is
    assigned to or, without one, the two words before it.
    """
    rows = docs.select(
        *(column.alias(name) for name, column in kept.items()), F.split(F.col(text_column), r"\s+").alias("words")
    )
    words = F.col("words")
    single = F.filter(
        F.transform(words, lambda word, i: F.struct(i.alias("i"), word.alias("word"), _follows(words, i).alias("follows"))),
        lambda found: found["follows"]
        | found["word"].rlike("[=:].")
        | ((F.length(found["word"]) >= MIN_LENGTH) & found["word"].rlike(VALUE)),
    )
    found = rows.select(*kept, "words", F.explode(F.concat(single, *(_phrases(words, q) for q in "\"'"))).alias("found"))
    at = F.col("found.i")
    neighbours = F.array(*(F.get("words", at + offset) for offset in (-2, -1, 1)))
    found = found.select(
        *kept,
        at.alias("word_index"),
        F.col("found.word").alias("word"),
        F.transform(F.array_compact(neighbours), lambda word: F.lower(F.regexp_replace(word, r"[^\w=:]", ""))).alias(
            "neighbours"
        ),
        F.concat_ws(" ", F.get("words", at - 2), F.get("words", at - 1)).alias("before"),
        F.regexp_count("found.word", F.lit(r"[/\\]|://|\.\w")).alias("path_marks"),
        F.explode(_values(F.col("found.word"), F.col("found.follows"))).alias("candidate"),
    )
    name = F.col("candidate.name")
    return found.select(
        *kept,
        "word_index",
        "word",
        "neighbours",
        "path_marks",
        F.when(name != "", name).otherwise(F.col("before")).alias("lead"),
        F.col("candidate.value").alias("value"),
    )


def _measured(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """Candidates with the numbers that the forest reads."""
    n_chars = F.length("value")
    known = "(?i)" + "|".join(map(re.escape, dictionary)) if dictionary else "(?!)"
    return found.withColumns(
        {
            "n_chars": n_chars,
            "transitions": F.regexp_count("value", F.lit(_TRANSITIONS)) / n_chars,
            "digit_share": F.regexp_count("value", F.lit("[0-9]")) / n_chars,
            "capital_share": F.regexp_count("value", F.lit("[A-Z]")) / n_chars,
            "sign_share": F.regexp_count("value", F.lit(r"[^\p{L}0-9]")) / n_chars,
            "covered_share": 1 - F.length(F.regexp_replace("value", known, "")) / n_chars,
            "assigned": F.col("word").rlike("[=:].").cast("int"),
            "named": F.col("lead").rlike(CREDENTIAL).cast("int"),
        }
    )


def _dictionary(findings: DataFrame, text_column: str) -> list[str]:
    """The most frequent longer words of the findings, longest first, so that a pattern of them prefers the longest."""
    words = findings.select(F.explode(F.split(F.lower(text_column), r"[^\p{L}]+")).alias("word"))
    counts = words.where(F.length("word") >= DICTIONARY_LETTERS).groupBy("word").count()
    top = counts.orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS).collect()
    return sorted((row.word for row in top), key=lambda word: (-len(word), word))


class SecretScanner:
    """A trained forest and the dictionary that its features were measured with."""

    def __init__(self, forest: PipelineModel | None, dictionary: list[str]):
        self.forest = forest
        self.dictionary = dictionary

    def scan(self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
        """The candidates in ``docs`` and whether they are secrets.

        Returns one row per candidate: ``doc_id``, ``word_index`` (from 0),
        ``n_chars``, ``value_sha256`` (so that results can be stored and
        compared without the secret), ``score`` (0 to 1) and ``is_secret``
        (0.5 or more). A word can hold several candidates, as JSON without
        blanks does, and an assigned value with dividing signs in it is also
        reported in its parts. Without quotes, a full stop, comma or bracket
        at the end of a value is not taken as part of it. NULL and empty texts have no candidates; repeated rows
        and repeated values are reported each. Other columns are ignored.
        """
        found = _measured(candidates(docs, {"doc_id": F.col(id_column)}, text_column), self.dictionary)
        if self.forest is None:
            scored = found.withColumn("score", F.lit(1.0))
        else:
            scored = self.forest.transform(found).withColumn("score", vector_to_array("probability")[1])
        return scored.select(
            "doc_id",
            "word_index",
            "n_chars",
            F.sha2("value", 256).alias("value_sha256"),
            "score",
            (F.col("score") >= 0.5).alias("is_secret"),
        )


def train(
    findings: DataFrame, text_column: str = "text", label_column: str = "is_secret", value_column: str | None = None
) -> SecretScanner:
    """Train a scanner on labelled ``findings``: short texts around a value, with 1 if it is a secret and 0 if not.

    ``value_column`` names the column with the value itself; other candidates
    in the text then count as harmless. Without it the label holds for all.

    Without findings of both labels there is nothing to learn, and every
    candidate is reported with score 1.
    """
    labelled = findings.where(F.col(label_column).isNotNull() & F.col(text_column).isNotNull())
    dictionary = _dictionary(labelled, text_column)
    labels = {"label": F.col(label_column).cast("double"), "labelled_value": F.col(value_column) if value_column else F.lit(None)}
    found = _measured(candidates(labelled, labels, text_column), dictionary)
    if value_column:
        meant = F.contains("value", "labelled_value") | F.contains("labelled_value", "value")
        found = found.withColumn("label", F.when(meant, F.col("label")).otherwise(0.0))
    if found.select("label").distinct().count() < 2:
        return SecretScanner(None, dictionary)
    forest = Pipeline(
        stages=[
            HashingTF(inputCol="neighbours", outputCol="neighbour_features", numFeatures=NEIGHBOUR_FEATURES, binary=True),
            VectorAssembler(inputCols=[*_NUMBERS, "neighbour_features"], outputCol="features"),
            RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED),
        ]
    )
    return SecretScanner(forest.fit(found), dictionary)
