"""Secret detection: a high-recall regex finds candidates and a random forest drops false positives.

A *finding* is a row with the candidate's `value`, the `path` of its file, and the text `before` and
`after` it. Training uses Spark ML; scanning uses only built-in Spark SQL functions.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    get,
    lag,
    lead,
    left,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    right,
    size,
    split,
    struct,
    xxhash64,
)

from eventfold.functions.names import column
from eventfold.llm.documents import (
    with_columns_no_inline,
    document_key,
    id_from_key,
    stash_extra_columns,
    settle,
    sanitized_text,
)
from eventfold.llm.forest import Forest
from eventfold.llm.secret_features import with_features
from eventfold.storage import temporary_folder
from eventfold.storage.paths import SharedPath

FINDING_COLUMNS = ("value", "path", "before", "after")
CONTEXT_CHARS = 40

_MIN_CANDIDATE_CHARS = 6
_CANDIDATE = "(?<![A-Za-z0-9+_-])(?:{})".format(
    "|".join(
        [
            # The password in a URL.
            r"(?<=:)[^\s:/@\"']{6,}+(?=@)",
            # A quoted value in an assignment.
            r"""(?<=["'])(?<=[:=]\s{0,3}["'])[^\s"']{6,}+(?=["'])""",
            # An unquoted value assigned to a name such as password or api_key.
            r"(?<=[:=]|[:=] )(?<=(?i:passw(?:or)?d|pwd|secret|token|key) ?[:=] ?)"
            r"""[^\s"',;]{6,}+""",
            # Any long run of Base64 or URL-safe Base64 characters, as used in keys.
            r"[A-Za-z0-9+_-][A-Za-z0-9+/_-]{15,}+={0,2}",
        ]
    )
)


@dataclass(frozen=True)
class SecretModel:
    """A trained random forest and the dictionary used to compute its features."""

    forest: Forest
    dictionary: Sequence[str]

    def judge(self, findings: DataFrame) -> DataFrame:
        """Add the predicted `probability` that each finding is a secret."""
        finding = struct(*map(column, findings.drop("probability").columns)).alias(
            "finding"
        )
        featurized = _with_feature_array(
            findings.select(finding, *FINDING_COLUMNS), self.dictionary
        )
        scored = with_columns_no_inline(
            featurized, chance=self.forest.probability(col("features"))
        )
        return scored.select("finding.*", col("chance").alias("probability"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file. The file contains none of the training findings."""
        SharedPath(spark, path).write_text(json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SecretModel":
        """Load a model written by `save`."""
        payload = json.loads(SharedPath(spark, path).read_text())
        return cls(Forest(**payload["forest"]), tuple(payload["dictionary"]))


def train_secret_model(
    labeled: DataFrame,
    dictionary: Sequence[str] = (),
    max_rows: int = 100_000,
    n_trees: int = 40,
    max_depth: int = 10,
    seed: int = 0,
) -> SecretModel:
    """Train the forest on findings with a boolean `is_secret` label. Both classes are required.

    At most `max_rows` findings are sampled by hash, after dropping unlabeled and duplicate
    findings.
    """
    examples = (
        labeled.select(*FINDING_COLUMNS, "is_secret")
        .dropna(subset="is_secret")
        .distinct()
    )
    sampled = examples.orderBy(xxhash64(lit(seed), *examples.columns)).limit(max_rows)
    train_df = _with_feature_array(sampled, dictionary).select(
        array_to_vector("features").alias("features"),
        col("is_secret").cast("double").alias("label"),
    )
    with temporary_folder(labeled.sparkSession, "findings") as temp_dir:
        train_df = settle(train_df, temp_dir)
        if train_df.agg(F.min("label") < F.max("label")).first()[0] is not True:
            raise ValueError("training needs both secrets and false alarms")
        classifier = RandomForestClassifier(
            numTrees=n_trees, maxDepth=max_depth, seed=seed
        )
        model = classifier.fit(train_df)
    return SecretModel(
        Forest.from_model(labeled.sparkSession, model), tuple(dictionary)
    )


def find_candidates(docs: DataFrame, path_column: str) -> DataFrame:
    """Extract all findings, each with its `doc_id` and `start` (0-based code point offset).

    Findings are deduplicated across rows with equal id, path and text. Only findings are shuffled.
    """
    texts = stash_extra_columns(docs, path_column).select(
        document_key(),
        column(path_column).cast("string").alias("path"),
        sanitized_text().alias("text"),
    )
    # A text alternates between unmatched gaps and candidates, starting and ending with a gap.
    texts = with_columns_no_inline(
        texts, values=regexp_extract_all("text", lit(_CANDIDATE), 0)
    )
    texts = with_columns_no_inline(
        texts.filter(size("values") > 0), gaps=split("text", _CANDIDATE)
    )
    matches = texts.select(
        "key", "path", "gaps", posexplode("values").alias("number", "value")
    )
    gap = get("gaps", col("number"))
    next_gap = get("gaps", col("number") + 1)
    width = lit(CONTEXT_CHARS)
    matches = matches.select(
        *["key", "path", "number", "value"],
        length(gap).alias("gap_length"),
        right(gap, width).alias("before"),
        left(next_gap, width).alias("after"),
    ).distinct()

    window = Window.partitionBy("key", "path").orderBy("number")
    end = F.sum(col("gap_length") + length("value")).over(window)
    shifts = range(1, CONTEXT_CHARS // _MIN_CANDIDATE_CHARS + 2)
    lags = [
        lag(concat("before", right("value", width)), n).over(window) for n in shifts
    ]
    leads = [
        lead(concat(left("value", width), "after"), n).over(window) for n in shifts
    ]
    return matches.select(
        id_from_key(col("key")).alias("doc_id"),
        (end - length("value")).alias("start"),
        "value",
        "path",
        right(concat_ws("", *reversed(lags), "before"), width).alias("before"),
        left(concat_ws("", "after", *leads), width).alias("after"),
    )


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_column: str = "source",
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the findings classified as secrets, with `doc_id`, `start` and `probability`.

    Null or empty texts produce no findings. Null ids and paths are preserved.
    """
    scored = model.judge(find_candidates(docs, path_column))
    return scored.filter(col("probability") >= min_probability)


def _with_feature_array(findings: DataFrame, dictionary: Sequence[str]) -> DataFrame:
    return with_features(findings, dictionary).withColumn(
        "features", array("features.*")
    )
