"""Epoch-based training of a Spark ML multilayer perceptron on images, with augmentation and early stopping."""

from dataclasses import asdict, astuple, dataclass, fields
from datetime import date
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions import pixels, sql
from wardline.functions.draws import DEFAULT_SEED, uniform
from wardline.ml import images as image_models
from wardline.ml.labels import class_counts, class_index, class_weights
from wardline.ml.registry import Registry
from wardline.session import run_concurrently, materialize, get_shuffle_partitions
from wardline.vocabulary import IMAGE_CLASSES


@dataclass(frozen=True)
class Schedule:
    """Training hyperparameters.

    Each epoch runs ``steps`` L-BFGS iterations over the train split, starting from the previous epoch's weights.
    Warm-up epochs use the original images. Each fine-tuning epoch adds newly augmented copies.
    """

    warmup_epochs: int = 2
    max_epochs: int = 12
    patience: int = 5
    steps: int = 8
    hidden_layers: tuple[int, ...] = (32, 16)
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class EpochMetrics:
    """Training and validation metrics for one epoch."""

    epoch: int
    phase: str
    train_loss: float
    train_f1_macro: float
    val_loss: float
    val_f1_macro: float


def train_network(
    registry: Registry, images_df: DataFrame, day: date, schedule: Schedule = Schedule()
) -> DataFrame:
    """Train the network, publish the model with the best validation F1, and score all images with it.

    ``images_df`` is the output of ``prepare_training_images``. Fine-tuning stops early once validation F1 has not
    improved for ``patience`` epochs.
    """
    spark = images_df.sparkSession
    train_df = images_df.where("split = 'train'")
    weight = F.expr(
        sql.lookup(
            class_weights(class_counts(train_df, "class_target", IMAGE_CLASSES)),
            "class_target",
        )
    )
    eval_df, balanced_df = run_concurrently(
        spark,
        lambda: materialize(
            _build_examples(
                images_df.where("split != 'test'"), "split", weight.alias("weight")
            )
        ),
        lambda: materialize(
            _oversample_minority_classes(train_df, weight, schedule.seed)
        ),
    )
    unaugmented_df = materialize(_build_examples(balanced_df))
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True).fit(
        unaugmented_df
    )
    layers = [pixels.FEATURE_COUNT, *schedule.hidden_layers, len(IMAGE_CLASSES)]
    trainer = MultilayerPerceptronClassifier(
        featuresCol="scaled", layers=layers, maxIter=schedule.steps
    )
    trainer.setSeed(schedule.seed)

    history: list[EpochMetrics] = []
    best_model, stalled_epochs = None, 0
    for epoch in range(1, schedule.max_epochs + 1):
        is_warmup = epoch <= schedule.warmup_epochs
        epoch_df = (
            unaugmented_df
            if is_warmup
            else unaugmented_df.union(
                _build_examples(
                    balanced_df, draw=_make_augmentation_sampler(epoch, schedule.seed)
                )
            )
        )
        network = trainer.fit(scaler.transform(epoch_df))
        trainer.setInitialWeights(network.weights)
        model = PipelineModel([scaler, network])
        metrics = EpochMetrics(
            epoch,
            "warmup" if is_warmup else "finetune",
            *_compute_loss_and_f1(model, eval_df),
        )
        stalled_epochs = (
            stalled_epochs + 1
            if any(prev.val_f1_macro >= metrics.val_f1_macro for prev in history)
            else 0
        )
        history.append(metrics)
        if not stalled_epochs:
            best_model = model
        elif not is_warmup and stalled_epochs >= schedule.patience:
            break

    csv_rows = [
        [field.name for field in fields(EpochMetrics)],
        *(astuple(epoch) for epoch in history),
    ]
    history_csv = "".join(",".join(map(str, row)) + "\n" for row in csv_rows)
    return image_models.publish(
        registry,
        image_models.Network(best_model),
        images_df,
        asdict(schedule),
        day,
        history_csv,
    )


def _oversample_minority_classes(
    train_df: DataFrame, weight: Column, seed: int
) -> DataFrame:
    """Randomly oversample images in proportion to their class weight, since the perceptron has no sample weights."""
    min_weight = train_df.agg(F.min(weight)).first()[0]
    num_copies = F.floor(weight / min_weight + uniform("radiograph_id", seed, "copies"))
    oversampled_df = train_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), num_copies))
    )
    return oversampled_df.repartition(
        get_shuffle_partitions(train_df.sparkSession), "radiograph_id", "copy"
    )


def _make_augmentation_sampler(epoch: int, seed: int) -> pixels.RandomSampler:
    return partial(uniform, F.struct("radiograph_id", "copy", F.lit(epoch)), seed)


def _build_examples(
    images_df: DataFrame,
    *extra_cols: Column | str,
    draw: pixels.RandomSampler | None = None,
) -> DataFrame:
    features_df = image_models.with_features(images_df, draw)
    return features_df.select(
        "features", class_index("class_target", IMAGE_CLASSES), *extra_cols
    )


def _compute_loss_and_f1(model: PipelineModel, df: DataFrame) -> list[float]:
    """Compute class-weighted loss and macro F1 in one pass. Return ``[train_loss, train_f1, val_loss, val_f1]``."""
    true_class_prob = vector_to_array(F.col("probability"))[F.col("label").cast("int")]
    scored_df = model.transform(df).withColumn(
        "loss", -F.col("weight") * image_models.log_probability(true_class_prob)
    )
    metric_exprs = []
    for split_filter in ("split = 'train'", "split = 'val'"):
        is_true_positive = "label = {0} AND prediction = {0}"
        denominator_term = "int(label = {0}) + int(prediction = {0})"
        f1 = f"2 * count_if({split_filter} AND {is_true_positive}) / greatest(sum(if({split_filter}, {denominator_term}, 0)), 1)"
        f1_sum = " + ".join(map(f1.format, range(len(IMAGE_CLASSES))))
        metric_exprs += [
            f"ifnull(avg(if({split_filter}, loss, NULL)), 0)",
            f"({f1_sum}) / {len(IMAGE_CLASSES)}",
        ]
    return list(scored_df.selectExpr(*metric_exprs).first())
