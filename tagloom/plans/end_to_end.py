"""End-to-end pipeline: collect, process and train in one run."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tagloom.operators import similarity
from tagloom.operators.batches import ALL_BATCHES
from tagloom.operators.word2vec import Settings
from tagloom.plans import processing, training
from tagloom.sources.folders import Folder
from tagloom.sources.post_store import PostStore
from tagloom.streaming.capture import RollingCapture


def run_all(
    feed: DataFrame, folder: str, settings: Settings = training.NATIONAL
) -> DataFrame:
    """Run all pipeline stages on a streaming feed and return the best hashtag for each word in the vocabulary.

    All output is written to ``folder``. Restarting with the same folder skips completed stages and
    safely reruns the incomplete one.
    """
    spark = feed.sparkSession
    run_dir = Folder(spark, folder)
    store = PostStore(spark, run_dir / "stored-posts")
    output = training.TrainingOutput(spark, run_dir / "training")
    model_key = settings.model_key(suffix="Rand")

    def collect() -> None:
        RollingCapture(spark, run_dir / "captures").start(feed).awaitTermination()

    def process() -> None:
        processing.process_captures(
            spark, run_dir / "captures", ALL_BATCHES, store, run_dir / "corpora"
        )

    def index() -> None:
        training.save_indexes(
            training.stored_corpus(store.read()), output, seed=settings.seed
        )

    def train() -> None:
        training.train_variants(training.stored_corpus(store.read()), output, settings)

    for stage_name, stage_fn in (
        ("collect", collect),
        ("process", process),
        ("index", index),
        (model_key, train),
    ):
        _run_stage_once(run_dir, stage_name, stage_fn)
    return similarity.best_hashtag_per_word(output.models.load(model_key))


def _run_stage_once(
    run_dir: Folder, stage_name: str, stage_fn: Callable[[], None]
) -> None:
    marker = f"_finished/{stage_name}"
    if not run_dir.exists(marker):
        stage_fn()
        run_dir.write(marker, [])
