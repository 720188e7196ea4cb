"""Secrets in texts: candidates by pattern, false positives removed by a random forest.

Candidates are runs of key-like characters with a digit. Each is described by its length, the
changes between kinds of characters, how much of it common words cover, path marks and the
words beside it. The forest is trained on findings that people (or a trusted rule) have
labelled and scores every candidate of every document.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = "[A-Za-z0-9+/_=-]"
CANDIDATE = f"(?<!{KEY})(?={KEY}*[0-9]){KEY}{{16,}}"
#: Characters kept on each side of a candidate.
CONTEXT = 60
#: Common words that count as dictionary.
DICTIONARY_WORDS = 400
#: Labelled findings used for training at most; a larger set is thinned evenly.
MAX_TRAINING_ROWS = 200_000
TREES, DEPTH = 20, 6

NAMES = r"(?i)(api.?key|secret|token|passw(or)?d|pwd|auth|bearer|credential|private)"
PLACEHOLDERS = r"(?i)(example|sample|dummy|placeholder|changeme|your.?|test)"
FEATURES = ["length", "transitions", "distinct_share", "digit_share", "upper_share", "dictionary_share", "slashes",
            "in_url", "named", "assigned", "quoted", "placeholder"]


def find_candidates(docs: DataFrame) -> DataFrame:
    """One row per candidate: doc_id, place (its number in the text), value, before and after.

    Null and empty texts have none. Rows that share a doc_id each give their own.
    """
    parts = docs.select("doc_id", F.regexp_extract_all("text", F.lit(CANDIDATE), 0).alias("found"),
                        F.split("text", CANDIDATE, -1).alias("around")).where(F.size("found") > 0)
    pieces = parts.select("doc_id", F.posexplode(F.arrays_zip(
        "found", F.expr("transform(slice(around, 1, size(found)), a -> right(a, {0}))".format(CONTEXT)).alias("before"),
        F.expr("transform(slice(around, 2, size(found)), a -> left(a, {0}))".format(CONTEXT)).alias("after"))))
    return pieces.select("doc_id", F.col("pos").alias("place"), F.col("col.found").alias("value"),
                         F.col("col.before").alias("before"), F.col("col.after").alias("after"))


def common_words(docs: DataFrame, n: int = DICTIONARY_WORDS) -> list[str]:
    """The most frequent words of three letters or more, over all documents."""
    words = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit("[a-z]{3,}"), 0)).alias("word"))
    top = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(n)
    return [r.word for r in top.collect()]


def describe(candidates: DataFrame, dictionary: list[str]) -> DataFrame:
    """Adds the forest's features."""
    value, size = F.col("value"), F.length("value")
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / size
    kinds: Column = value
    for pattern, mark in (("[a-z]+", "a"), ("[A-Z]+", "A"), ("[0-9]+", "0"), ("[^a-zA-Z0-9]+", "_")):
        kinds = F.regexp_replace(kinds, pattern, mark)
    longest_first = "|".join(sorted(dictionary, key=lambda w: (-len(w), w))) or "(?!)"
    flag = lambda column, pattern: F.coalesce(F.col(column).rlike(pattern), F.lit(False)).cast("int")
    return candidates.withColumns({
        "length": size, "transitions": F.length(kinds) - 1,
        "distinct_share": F.size(F.array_distinct(F.split(value, ""))) / size,
        "digit_share": share("[0-9]"), "upper_share": share("[A-Z]"),
        "dictionary_share": 1 - F.length(F.regexp_replace(F.lower(value), longest_first, "")) / size,
        "slashes": F.regexp_count(value, F.lit("/")), "in_url": flag("before", r"(://|www\.|[./?&])\S*$"),
        "named": flag("before", NAMES + r"\W{0,5}$"), "assigned": flag("before", r"[=:]\s*[\"']?$"),
        "quoted": flag("before", r"[\"']$"),
        "placeholder": (F.concat("before", "value").rlike(PLACEHOLDERS)).cast("int")})


def train(described: DataFrame) -> PipelineModel | None:
    """A forest from described findings with a boolean ``is_secret``.

    None without findings or where all are of one kind, as nothing tells false ones apart then.
    """
    rows = described.where("is_secret is not null").select(*FEATURES, F.col("is_secret").cast("double").alias("label"))
    n, secrets = rows.agg(F.count("*"), F.sum("label")).first()
    if not secrets or secrets == n:
        return None
    if n > MAX_TRAINING_ROWS:
        rows = rows.sample(MAX_TRAINING_ROWS / n, seed=1)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(rows)


def score(described: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Per candidate the share of trees' votes for a secret, and the verdict. The value itself
    is masked but for its first four characters. Without a model no candidate can be ruled out, so
    all count as secrets, with a null score."""
    votes = vector_to_array("probability")[1] if model else F.lit(None).cast("double")
    return (model.transform(described) if model else described).select(
        "doc_id", "place", F.concat(F.left("value", F.lit(4)), F.lit("...")).alias("masked"),
        F.length("value").alias("value_length"), votes.alias("score"), F.coalesce(votes > 0.5, F.lit(True)).alias("is_secret"))
