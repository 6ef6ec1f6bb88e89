"""Language and sentiment classifiers trained on the archive's labelled posts."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, SQLTransformer, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacelake.operators.columns import with_materialized_column
from pacelake.operators.parallel import run_concurrently
from pacelake.plans.posts.archive import with_cleaned_text
from pacelake.plans.posts.language import UNKNOWN_LANGUAGE
from pacelake.plans.posts.sentiment import (
    NO_TEXT,
    SENTIMENTS,
    is_too_short,
    scored_text,
)
from pacelake.workspace import cached, materialize, write_and_read_back

log = logging.getLogger(__name__)

HOLD_OUT_EVERY = 5
# Feature hashing dimension. No terms are dropped, and a model takes 2 MB per label.
NUM_TERM_FEATURES = 1 << 18
SMOOTHING = 0.01

# Japanese and Chinese have no spaces, so each of their characters counts as a word.
_UNSPACED_SCRIPTS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}"
_WORD_PATTERN = rf"[{_UNSPACED_SCRIPTS}]|[\p{{L}}&&[^{_UNSPACED_SCRIPTS}]]+"


@dataclass(frozen=True)
class TextTask:
    """Configuration for a text classification task.

    The classifier trains on ``<name>_label`` values that satisfy ``is_label`` and writes predictions
    to the column ``name``. Posts that satisfy ``is_blank`` get ``blank_answer``. If there is no
    training data, all other posts get ``default_answer``.
    """

    name: str
    text: Callable[[], Column]
    is_label: Callable[[Column], Column]
    is_blank: Callable[[], Column]
    blank_answer: str
    default_answer: str

    @property
    def label(self) -> str:
        return f"{self.name}_label"


LANGUAGE = TextTask(
    name="language",
    text=lambda: F.col("cleaned_text"),
    is_label=lambda label: label.isNotNull(),
    is_blank=lambda: ~F.col("cleaned_text").rlike(r"\p{L}"),
    blank_answer=UNKNOWN_LANGUAGE,
    default_answer=UNKNOWN_LANGUAGE,
)

SENTIMENT = TextTask(
    name="sentiment",
    text=scored_text,
    is_label=lambda label: label.isin(*SENTIMENTS),
    is_blank=is_too_short,
    blank_answer=NO_TEXT,
    default_answer="neutral",
)


def fit_text_model(posts: DataFrame, task: TextTask) -> PipelineModel:
    """Train on cleaned posts with a valid label. Naive Bayes is count-based, so training is not iterative."""
    labelled_posts = posts.filter(task.is_label(F.col(task.label)) & ~task.is_blank())
    stages = [
        StringIndexer(
            inputCol=task.label, outputCol="label", stringOrderType="alphabetAsc"
        ),
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=NUM_TERM_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=SMOOTHING),
    ]
    with cached(
        _with_terms(labelled_posts, task).select(task.label, "terms")
    ) as examples:
        if examples.filter(F.size("terms") > 0).isEmpty():
            fallback_sql = f"SELECT *, '{task.default_answer}' AS answer FROM __THIS__"
            return PipelineModel([SQLTransformer(statement=fallback_sql)])
        indexer, hashing_tf, classifier = Pipeline(stages=stages).fit(examples).stages
    label_converter = IndexToString(
        inputCol="prediction", outputCol="answer", labels=indexer.labels
    )
    return PipelineModel(
        [
            hashing_tf,
            classifier.setRawPredictionCol("").setProbabilityCol(""),
            label_converter,
        ]
    )


def classify(posts: DataFrame, model: PipelineModel, task: TextTask) -> DataFrame:
    """Add the task's prediction column to a batch or streaming DataFrame of cleaned posts."""
    prediction = F.when(task.is_blank(), task.blank_answer).otherwise(F.col("answer"))
    return model.transform(_with_terms(posts, task)).select(
        *posts.columns, prediction.alias(task.name)
    )


def load_classifier(model_dir: str, task: TextTask) -> Callable[[DataFrame], DataFrame]:
    """Load the model saved by :func:`label_archive` and return a scoring function for the post stream."""
    model = PipelineModel.load(f"{model_dir}/model")
    return lambda posts: classify(posts, model, task)


def label_archive(archive: DataFrame, task: TextTask, model_dir: str) -> DataFrame:
    """Train and save a classifier, and return its prediction for every post in the archive.

    Every fifth post is marked ``held_out`` and excluded from training. The holdout set's confusion
    matrix is saved as ``confusion``, and its per-label accuracy as ``accuracy``.
    """
    held_out = (F.col("post_no") % HOLD_OUT_EVERY == 0).alias("held_out")
    posts = materialize(
        with_cleaned_text(archive).select(
            "post_no", held_out, task.label, "cleaned_text"
        )
    )
    model = fit_text_model(posts.filter(~F.col("held_out")), task)
    _, predictions = run_concurrently(
        archive.sparkSession,
        lambda: model.write().overwrite().save(f"{model_dir}/model"),
        lambda: _store_with_accuracy(
            classify(posts, model, task).drop("cleaned_text"), task, model_dir
        ),
    )
    return predictions


def _store_with_accuracy(
    predictions: DataFrame, task: TextTask, output_dir: str
) -> DataFrame:
    predictions = write_and_read_back(predictions, f"{output_dir}/answers")
    holdout_df = predictions.filter(F.col("held_out") & F.col(task.label).isNotNull())
    confusion_matrix = write_and_read_back(
        holdout_df.groupBy(task.label, task.name).agg(F.count("*").alias("posts")),
        f"{output_dir}/confusion",
    )
    accuracy = F.sum(
        F.when(F.col(task.label) == F.col(task.name), F.col("posts")).otherwise(0)
    ) / F.sum("posts")
    write_and_read_back(
        confusion_matrix.groupBy(task.label).agg(accuracy.alias("accuracy")),
        f"{output_dir}/accuracy",
    )
    log.info(
        "Held-out accuracy of the %s model: %s",
        task.name,
        confusion_matrix.agg(accuracy).first()[0],
    )
    return predictions


def _with_terms(posts: DataFrame, task: TextTask) -> DataFrame:
    """Add a ``terms`` column of unigrams and bigrams. Bigrams distinguish "not great" from "great"."""
    tokenized = with_materialized_column(
        posts,
        "words",
        F.regexp_extract_all(F.lower(task.text()), F.lit(_WORD_PATTERN), 0),
    )
    bigrams = F.transform(
        "words", lambda word, i: F.concat(word, F.lit(" "), F.get("words", i + 1))
    )
    return tokenized.withColumn("terms", F.concat("words", F.array_compact(bigrams)))
