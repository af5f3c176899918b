"""Secrets in documents, with a random forest that removes false positives.

Every run of 16 or more letters, digits and ``+/_-`` is a candidate, also long
words, since a key or passphrase may have letters only.  After a credential name,
as in ``password: ...``, 8 characters with a letter and a digit are enough.  A
forest trained on
labelled findings judges candidates by their length, their transitions
between characters, how much of them a dictionary explains, the path of the
document and the neighbouring words.  Secrets themselves never leave the
scan: findings carry a hash and a place.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.column import Column

from cartlens.llm.corpus import stored

IN_VALUE = r"[A-Za-z0-9+/_\-]"
VALUE = rf"(?=[+/_\-]*[A-Za-z0-9]){IN_VALUE}{{16,}}"
MIXED_VALUE = rf"(?={IN_VALUE}*[A-Za-z])(?={IN_VALUE}*[0-9]){IN_VALUE}{{8,}}"
FIELD_START = r"[\p{L}\p{N}].*[,;&{}|]"  # an earlier field of the same token, as in a=1;b=2
CONTEXT = 100  # characters looked at on each side of a value inside its token
CREDENTIAL_WORDS = r"(?i)(pass|pwd|secret|token|key|auth|credential|bearer)"
NAMED_VALUE = rf"{CREDENTIAL_WORDS}\w*\W{{0,3}}[=:]\W{{0,3}}{MIXED_VALUE}"
SAMPLE_PATHS = r"(?i)(test|example|sample|fixture|mock|doc)"
MAX_FINDINGS = 20_000  # labelled findings the forest is trained on
FEATURES = [
    "length",
    "digits",
    "class_changes",
    "unusual_pairs",
    "dictionary_coverage",
    "sample_path",
    "credential_before",
    "assigned",
    "word_after",
]


def value_edges(least: int) -> str:
    """Where runs of ``least`` or more characters that values have begin and end."""
    return rf"(?<!{IN_VALUE})(?={IN_VALUE}{{{least}}})|(?<={IN_VALUE}{{{least}}})(?!{IN_VALUE})"


def grams(text: Column, size: int) -> Column:
    """All distinct runs of ``size`` characters."""
    places = F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(text) - size + 1))
    return F.array_distinct(F.transform(places, lambda i: F.substring(text, i, F.lit(size))))


def find_candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """(doc_id, place, part, path, before, name, value, after) of every candidate value.

    ``place`` is the number of the token in the text.  A token such as a line
    of minified JSON may hold many values: ``part`` numbers the pieces into
    which the values cut it.  ``name`` is what stands in front of the value in
    its field of the token (as in ``name=value``), ``before`` the two tokens
    ahead of the first field.  Null and empty texts have no candidates.
    """

    def named(w: Column, i: Column) -> Column:
        return (F.length(w) >= 8) & F.concat_ws(" ", F.get("tokens", i - 1), w).rlike(NAMED_VALUE) & w.rlike(MIXED_VALUE)

    found = F.filter(
        F.transform(
            "tokens",
            lambda w, i: F.when(
                ((F.length(w) >= 16) & w.rlike(VALUE)) | named(w, i),
                F.struct(
                    i.alias("place"),
                    F.when(named(w, i), F.split(w, value_edges(8))).otherwise(F.split(w, value_edges(16))).alias("parts"),
                    F.concat_ws(" ", F.get("tokens", i - 2), F.get("tokens", i - 1)).alias("before"),
                    F.coalesce(F.get("tokens", i + 1), F.lit("")).alias("after"),
                ),
            ),
        ),
        lambda c: c.isNotNull(),
    )

    def part(steps: int) -> Column:
        return F.coalesce(F.get("c.parts", F.col("part") + steps), F.lit(""))

    return (
        docs.select("doc_id", F.coalesce(F.col(path), F.lit("")).alias("path"), F.split("text", r"\s+").alias("tokens"))
        .select("doc_id", "path", F.explode(found).alias("c"))
        .select("doc_id", "path", "c", F.posexplode("c.parts").alias("part", "value"))
        .where(F.col("value").rlike(f"^(?:{VALUE}|{MIXED_VALUE})$"))
        .withColumn("ahead", F.right(F.concat(part(-2), part(-1)), F.lit(CONTEXT)))
        .withColumn("rest", F.left(F.concat(part(1), part(2)), F.lit(CONTEXT)))
        .select(
            "doc_id",
            "c.place",
            "part",
            "path",
            F.when(F.col("ahead").rlike(FIELD_START), "").otherwise(F.col("c.before")).alias("before"),
            F.regexp_extract("ahead", r"[^,;&{}|]*$", 0).alias("name"),
            "value",
            F.when(F.col("rest").rlike(r"[\p{L}\p{N}]"), F.col("rest")).otherwise(F.col("c.after")).alias("after"),
        )
    )


def letter_code(run: Column, size: int) -> Column:
    """The number of a run of letters a-z among all runs of its size."""
    code = F.lit(0)
    for place in range(1, size + 1):
        code = code * 26 + F.ascii(F.substring(run, place, 1)) - 97
    return code


def dictionary_table(dictionary: DataFrame, size: int) -> Column:
    """For each run of ``size`` letters a-z, "1" if a word of the dictionary has it: a constant array of 26**size."""
    runs = dictionary.select(F.explode(grams(F.lower("word"), size)).alias("run")).where(F.col("run").rlike(f"^[a-z]{{{size}}}$"))
    table = bytearray(b"0" * 26**size)
    for row in runs.select(letter_code(F.col("run"), size).alias("code")).distinct().collect():
        table[row.code] = ord("1")
    return F.split(F.lit(table.decode()), "")


def describe(candidates: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the forest's features.  ``dictionary`` has a column ``word`` of ordinary words."""
    value, lower = F.col("value"), F.lower("value")
    ahead = F.concat_ws(" ", "before", "name")
    changes = F.regexp_count(value, F.lit(r"(?<=[a-z])(?=[A-Z0-9])|(?<=[A-Z])(?=[a-z0-9])|(?<=[0-9])(?=[A-Za-z])"))

    def known(size: int) -> Column:
        own, table = grams(lower, size), dictionary_table(dictionary, size)
        in_words = F.filter(own, lambda run: run.rlike(f"^[a-z]{{{size}}}$") & (F.get(table, letter_code(run, size)) == "1"))
        return F.size(in_words) / F.size(own)

    return candidates.select(
        *candidates.columns,
        F.length(value).cast("double").alias("length"),
        (F.regexp_count(value, F.lit(r"\d")) / F.length(value)).alias("digits"),
        (changes / F.length(value)).alias("class_changes"),
        (1 - known(2)).alias("unusual_pairs"),
        known(4).alias("dictionary_coverage"),
        F.col("path").rlike(SAMPLE_PATHS).cast("double").alias("sample_path"),
        ahead.rlike(CREDENTIAL_WORDS).cast("double").alias("credential_before"),
        ahead.rlike(r"[=:]\W*$").cast("double").alias("assigned"),
        F.col("after").rlike(r"^\p{L}+\W?$").cast("double").alias("word_after"),
    )


def train_forest(findings: DataFrame, dictionary: DataFrame, max_findings: int = MAX_FINDINGS) -> PipelineModel:
    """A forest from labelled findings: the columns of `find_candidates` and ``label`` (1 secret, 0 not).

    With more than ``max_findings`` findings, a hash of doc_id, place and
    part picks an even sample.  Findings of both labels are needed.
    """
    findings = stored(findings.where("label IS NOT NULL"), "labelled-findings")
    share = min(1.0, max_findings / max(1, findings.count()))
    picked = findings.where(F.pmod(F.xxhash64("doc_id", "place", "part"), F.lit(1 << 30)) < int(share * (1 << 30)))
    forest = RandomForestClassifier(numTrees=30, maxDepth=6, minInstancesPerNode=2, seed=7, labelCol="label")
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features")
    rows = describe(picked, dictionary).withColumn("label", F.col("label").cast("double"))
    return Pipeline(stages=[assembled, forest]).fit(rows)


def scan_secrets(
    docs: DataFrame, findings: DataFrame, dictionary: DataFrame, path: str = "source", secret_from: float = 0.5
) -> DataFrame:
    """(doc_id, place, part, length, value_sha256, score, is_secret) of every candidate in ``docs``."""
    model = train_forest(findings, dictionary)
    judged = model.transform(describe(find_candidates(docs, path), dictionary))
    score = vector_to_array("probability")[1]
    return judged.select(
        "doc_id",
        "place",
        "part",
        F.col("length").cast("int").alias("length"),
        F.sha2("value", 256).alias("value_sha256"),
        score.alias("score"),
        (score >= secret_from).alias("is_secret"),
    )
