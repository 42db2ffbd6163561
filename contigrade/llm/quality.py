"""Document quality scoring with a trained classifier, and rule-based filters for repetition and boilerplate."""

import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_distinct,
    crc32,
    length,
    lit,
    lower,
    posexplode,
    regexp_replace,
    sequence,
    sha2,
    size,
    split,
    struct,
    transform,
    trim,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_64_intdigest

from contigrade.functions.skew import salted_lookup
from contigrade.llm.batches import iter_rows
from contigrade.scratch import checkpoint_as_parquet

# Words are hashed into a fixed number of buckets, so the model size is independent of the corpus.
WORD_HASH_BUCKETS = 2**15
DIMENSIONS = 32
# Number of non-zero (+1 or -1) entries in an index vector.
INDEX_VECTOR_NONZEROS = 2
# Number of words a task buffers before updating the context vectors.
CHUNK_WORDS = 1_000_000

NUM_FEATURES = 2 * DIMENSIONS + 5
HIDDEN_UNITS = 32
TRAINING_STEPS = 1500
BATCH_ROWS = 256

REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
TEXT_METRICS_TYPE = pa.struct(
    dict.fromkeys(
        ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
        pa.int64(),
    )
)

# A word's shape is the classes of its first and last bytes: uppercase, other letter, digit, or the symbol itself.
_BYTE_CLASS_TABLE = bytes.maketrans(
    (
        string.whitespace
        + string.ascii_uppercase
        + string.digits
        + string.ascii_lowercase
    ).encode()
    + bytes(range(128, 256)),
    b" " * 6 + b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)


def _generate_index_vectors(
    num_vectors: int, num_nonzeros: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and signs of the non-zero entries of deterministically seeded sparse random vectors."""
    samples = np.random.default_rng(num_nonzeros).integers(
        2 * DIMENSIONS, size=(num_nonzeros, num_vectors), dtype=np.int32
    )
    return samples // 2, (samples % 2 * 2 - 1).astype(np.int8)


def _hash_words(text: bytes) -> np.ndarray:
    words = text.split()
    return (
        np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        % WORD_HASH_BUCKETS
    ).astype(np.int32)


def learn_word_vectors(documents: DataFrame) -> np.ndarray:
    """Learn word vectors by random indexing: each word's vector is the sum of its neighbours' index vectors.

    Each task computes partial sums, which are then merged by slice. The sums are integers, so they don't depend on
    the partitioning. Returns ``WORD_HASH_BUCKETS`` rows, each of unit length, or zero for unseen words.
    """
    num_slices = 1024

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        positions, signs = _generate_index_vectors(
            WORD_HASH_BUCKETS, INDEX_VECTOR_NONZEROS
        )
        sums = np.zeros(WORD_HASH_BUCKETS * DIMENSIONS)

        def accumulate(hashed_texts: list[np.ndarray]) -> None:
            left = np.concatenate([buckets[:-1] for buckets in hashed_texts])
            right = np.concatenate([buckets[1:] for buckets in hashed_texts])
            for words, neighbours in ((left, right), (right, left)):
                for position, sign in zip(positions, signs):
                    sums[:] += np.bincount(
                        words * DIMENSIONS + position[neighbours],
                        sign[neighbours],
                        len(sums),
                    )

        buffer, num_buffered_words = [], 0
        for (text,) in iter_rows(batches):
            if num_buffered_words >= CHUNK_WORDS:
                accumulate(buffer)
                buffer, num_buffered_words = [], 0
            buffer.append(_hash_words(text or b""))
            num_buffered_words += len(buffer[-1]) + 1
        if buffer:
            accumulate(buffer)
            packed_slices = [
                slice_sums.tobytes()
                for slice_sums in sums.astype("<i8").reshape(num_slices, -1)
            ]
            yield pa.record_batch(
                {"slice": np.arange(num_slices), "sums": packed_slices}
            )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for slice_id, sums in iter_rows(batches):
            totals[slice_id] = totals.get(slice_id, 0) + np.frombuffer(sums, "<i8")
        if totals:
            yield pa.record_batch(
                {
                    "slice": list(totals),
                    "sums": [total.tobytes() for total in totals.values()],
                }
            )

    slice_totals = (
        documents.select(col("text").cast("binary"))
        .mapInArrow(compute_partial_sums, "slice long, sums binary")
        .repartition("slice")
        .mapInArrow(merge_partial_sums, "slice long, sums binary")
    )
    vectors = np.zeros((num_slices, WORD_HASH_BUCKETS * DIMENSIONS // num_slices))
    for row in slice_totals.collect():
        vectors[row.slice] = np.frombuffer(row.sums, "<i8")
    vectors = vectors.reshape(WORD_HASH_BUCKETS, DIMENSIONS)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1)).astype(
        np.float32
    )


def pool_texts(texts: pa.Array, word_vectors: np.ndarray) -> np.ndarray:
    """Return one feature vector per text, pooled over all of its words.

    The features are the mean word vector, the mean word-shape index vector (which covers unseen words), and the
    log word count. Four more capture the diversity that mean pooling loses: the norms of both means, the ratio of
    distinct hash buckets to words, and the fraction of words whose bucket differs from the previous word's.
    """
    positions, signs = _generate_index_vectors(128 * 128, 4 * INDEX_VECTOR_NONZEROS)
    shape_vectors = np.zeros((128 * 128, DIMENSIONS), np.float32)
    shape_vectors[np.arange(128 * 128), positions] = signs / np.sqrt(len(signs))

    features = np.zeros((len(texts), NUM_FEATURES))
    for row, value in zip(features, texts):
        text = value.as_py() or b""
        buckets = _hash_words(text)
        if len(buckets):
            byte_classes = np.frombuffer(
                b" %b " % text.translate(_BYTE_CLASS_TABLE), np.uint8
            )
            word_bounds = np.flatnonzero(np.diff(byte_classes == ord(" ")))
            shapes = (
                byte_classes[word_bounds[::2] + 1].astype(np.int32) * 128
                + byte_classes[word_bounds[1::2]]
            )
            weights = np.full(len(buckets), 1 / len(buckets), np.float32)
            word_mean = weights @ word_vectors.take(buckets, axis=0)
            shape_mean = weights @ shape_vectors.take(shapes, axis=0)
            diversity = [
                (1 + np.count_nonzero(np.diff(seq))) / len(buckets)
                for seq in (np.sort(buckets), buckets)
            ]
            row[:DIMENSIONS], row[DIMENSIONS:-5] = word_mean, shape_mean
            row[-5:] = (
                np.log1p(len(buckets)),
                np.sqrt(word_mean @ word_mean),
                np.sqrt(shape_mean @ shape_mean),
                *diversity,
            )
    return features


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass
class Network:
    """Binary classifier with one ReLU hidden layer, calibrated by temperature scaling."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the standardised inputs, the hidden activations and the raw logits."""
        hidden_weights, hidden_bias, output_weights, output_bias = self.weights
        inputs = (features - self.centre) / self.scale
        hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        return inputs, hidden, hidden @ output_weights + output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.forward(features)[2] / self.temperature)


def fit_network(features: np.ndarray, labels: np.ndarray) -> Network:
    """Train with Adam on a stratified 80% split, and calibrate the temperature on the remaining 20%.

    If either class is missing, training is skipped and the network always predicts the smoothed prior of label 1.
    """
    rng = np.random.default_rng(0)
    input_dim = features.shape[1]
    prior_odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
    weights = [
        rng.normal(0, input_dim**-0.5, (input_dim, HIDDEN_UNITS)),
        *np.zeros((2, HIDDEN_UNITS)),
        np.log([prior_odds]),
    ]
    if len(set(labels)) < 2:
        return Network(np.zeros(input_dim), np.ones(input_dim), weights)

    network = Network(features.mean(axis=0), features.std(axis=0).clip(1e-3), weights)
    idx_by_class = np.argsort(labels, kind="stable")
    calibration_idx = idx_by_class[2:-1:5]
    train_idx = np.delete(idx_by_class, np.s_[2:-1:5])
    first_moment = [0.0] * len(weights)
    second_moment = [0.0] * len(weights)
    for step in range(1, TRAINING_STEPS + 1):
        batch_idx = rng.choice(train_idx, BATCH_ROWS)
        inputs, hidden, logits = network.forward(features[batch_idx])
        logit_grad = (_sigmoid(logits) - labels[batch_idx]) / BATCH_ROWS
        hidden_grad = np.outer(logit_grad, weights[2]) * (hidden > 0)
        gradients = [
            inputs.T @ hidden_grad,
            hidden_grad.sum(axis=0),
            hidden.T @ logit_grad,
            logit_grad.sum(),
        ]
        learning_rate = (
            0.01
            * (1 - step / TRAINING_STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for index, (gradient, weight_decay) in enumerate(
            zip(gradients, (1e-3, 0, 1e-3, 0))
        ):
            gradient = gradient + weight_decay * weights[index]
            first_moment[index] = 0.9 * first_moment[index] + 0.1 * gradient
            second_moment[index] = 0.999 * second_moment[index] + 0.001 * gradient**2
            weights[index] -= (
                learning_rate
                * first_moment[index]
                / (np.sqrt(second_moment[index]) + 1e-8)
            )

    if len(calibration_idx):
        # Label smoothing keeps the temperature from collapsing towards zero when every row is classified correctly.
        logits = network.forward(features[calibration_idx])[2]
        targets = (labels[calibration_idx] * len(calibration_idx) + 1) / (
            len(calibration_idx) + 2
        )
        temperatures = np.geomspace(0.1, 10, 201)
        losses = [
            np.mean(np.logaddexp(0, logits / value) - targets * logits / value)
            for value in temperatures
        ]
        network.temperature = float(temperatures[np.argmin(losses)])
    return network


@dataclass
class QualityModel:
    word_vectors: np.ndarray
    network: Network


def train_quality_model(
    documents: DataFrame, labels: DataFrame, max_training_rows: int = 20_000
) -> QualityModel:
    """Learn word vectors from all ``documents``, and train the network on ``labels`` (``doc_id``, ``quality``).

    The network is fitted on at most ``max_training_rows`` labelled documents, sampled by hash. Only their features,
    not their texts, are collected to the driver. Labels other than 0 and 1, labels without a matching document, and
    documents with conflicting labels are ignored. Duplicate documents and labels count once.
    """
    word_vectors = learn_word_vectors(documents)
    broadcast_vectors = documents.sparkSession.sparkContext.broadcast(word_vectors)

    @arrow_udf("binary")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in pool_texts(texts, broadcast_vectors.value)],
            pa.binary(),
        )

    sampled_labels = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .where(col("label").isin(0, 1))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_training_rows)
    )
    examples = sorted(
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(
            "draw",
            "label",
            extract_features(col("text").cast("binary")).alias("features"),
        )
        .groupBy("draw", "label")
        .agg(F.min("features").alias("features"))
        .collect()
    )
    features = np.frombuffer(b"".join(row.features for row in examples)).reshape(
        -1, NUM_FEATURES
    )
    return QualityModel(
        word_vectors, fit_network(features, np.array([row.label for row in examples]))
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return each input row as the struct ``document``, with the ``score`` of its full text, without a shuffle.

    The score is the probability of label 1 and depends only on the text. Null text is treated as empty. Each input
    row produces one output row, including rows with null or duplicate ids; empty input produces no rows. A very
    long text uses about 300 bytes of memory per word.
    """
    broadcast_vectors = documents.sparkSession.sparkContext.broadcast(
        model.word_vectors
    )
    network = model.network

    @arrow_udf("double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(
            network.probabilities(pool_texts(texts, broadcast_vectors.value)).round(9)
        )

    return documents.select(
        struct("*").alias("document"),
        predict(col("text").cast("binary")).alias("score"),
    )


def quality_scores(
    spark: SparkSession, data_dir: str, min_score: float = 0.3
) -> DataFrame:
    """Train on ``labels`` and score all ``documents``, marking about 20% as ``held_out`` for evaluation."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))
    model = train_quality_model(documents, labels.where(~is_held_out))
    return (
        score_quality(documents, model)
        .select("document.doc_id", "score")
        .select("doc_id", is_held_out.alias("held_out"), "score")
        .withColumn("predicted", (col("score") >= min_score).cast("int"))
    )


def compute_text_metrics(text: bytes) -> tuple[int, int, int, int, int]:
    """Compute the ``TEXT_METRICS_TYPE`` fields for a UTF-8 text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    ngrams = list(zip(*(words[offset:] for offset in range(REPEAT_WINDOW))))
    num_repeat_words = 0
    if len(set(ngrams)) < len(ngrams):
        ngram_counts = Counter(ngrams)
        is_repeated = [ngram_counts[ngram] > 1 for ngram in ngrams]
        num_repeat_words = np.count_nonzero(
            np.convolve(is_repeated, np.ones(REPEAT_WINDOW))
        )
    return (
        len(words),
        len(text.translate(None, string.whitespace.encode()).decode(errors="replace")),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        num_repeat_words,
    )


def apply_quality_rules(
    documents: DataFrame,
    host_column: str = "source",
    max_doc_frequency: int = 4,
    min_retained_ratio: float = 0.3,
) -> DataFrame:
    """Remove per-host boilerplate lines, and flag documents that are short, repetitive or mostly boilerplate.

    Lines are compared after lowercasing, replacing digits with 0 and normalising whitespace. A line is boilerplate
    if it occurs in more than ``max_doc_frequency`` of its host's documents, regardless of line length or host size.
    Identical texts count once, so duplicates alone don't make a line boilerplate. A document is ``depleted`` if it
    retains less than ``min_retained_ratio`` of its characters, and ``base_failed`` if it has fewer than 20 words or
    more than 30% of its words are in repeated 8-grams.

    Returns one row per input row: ``doc_id``, the ``TEXT_METRICS_TYPE`` fields for the original text,
    ``base_failed``, ``kept``, ``depleted``, ``n_removed_lines`` and ``clean_text``. Null text is treated as empty
    and fails. Null hosts form their own group. Null ids and duplicate rows are evaluated like any other row, and
    other columns are ignored. Empty input produces no rows. A very long text is held in memory by a single task
    and processed in linear time.

    Only line hashes are shuffled, unless the removals are too large to broadcast, in which case the affected texts
    are shuffled too.
    """
    keyed_documents = documents.select(
        "doc_id",
        xxhash64(host_column).alias("host"),
        coalesce("text", lit("")).alias("text"),
    ).withColumn(
        "document", struct("doc_id", "host", xxhash64("text").alias("content"))
    )

    normalised = regexp_replace(
        lower("text"), r"[\x20\x09\x0B-\x0D]{2,}|[\x09\x0B-\x0D]", " "
    )
    normalised_lines = transform(
        split(regexp_replace(normalised, "[1-9]", "0"), "\n"), lambda line: trim(line)
    )
    hashed_lines = transform(
        normalised_lines,
        lambda line: struct(
            xxhash64("host", line).alias("line_hash"), length(line).alias("chars")
        ),
    )
    line_hashes = checkpoint_as_parquet(
        keyed_documents.select("document", hashed_lines.alias("lines")), "line_hashes"
    )
    lines = (
        line_hashes.withColumn(
            "all_chars",
            aggregate("lines.chars", lit(0), lambda acc, chars: acc + chars),
        )
        .select("document", "all_chars", posexplode("lines").alias("line_no", "line"))
        .select("document", "document.content", "all_chars", "line_no", "line.*")
        .where(col("chars") > 0)
    )

    boilerplate = (
        lines.groupBy("line_hash")
        .agg(count_distinct("content").alias("documents"))
        .where(col("documents") > max_doc_frequency)
        .select("line_hash")
    )
    removals = (
        salted_lookup(lines, boilerplate, ["line_hash"], salt_by="document")
        .select("document", "all_chars", "line_no", "chars")
        .distinct()
        .groupBy("document", "all_chars")
        .agg(
            collect_list("line_no").alias("removed"),
            F.sum("chars").alias("removed_chars"),
        )
    )

    @arrow_udf(from_arrow_type(TEXT_METRICS_TYPE))
    def compute_metrics(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_text_metrics(text.as_py()) for text in texts], TEXT_METRICS_TYPE
        )

    num_words = col("measures.n_words")
    removed_line_nos = coalesce("removed", array().cast("array<int>"))
    fails_base_rules = (num_words < 20) | (
        100 * col("measures.n_repeat_words") > 30 * num_words
    )
    has_low_retention = coalesce(
        1 - col("removed_chars") / col("all_chars") < min_retained_ratio, lit(False)
    )
    retained_line_nos = array_except(
        sequence(lit(0), size("lines") - 1), removed_line_nos
    )
    retained_lines = transform(retained_line_nos, lambda line_no: col("lines")[line_no])
    return (
        salted_lookup(
            keyed_documents, removals, ["document"], salt_by="doc_id", how="left"
        )
        .withColumn("measures", compute_metrics(col("text").cast("binary")))
        .withColumn("lines", split("text", "\n"))
        .select(
            "doc_id",
            "measures.*",
            fails_base_rules.alias("base_failed"),
            (~fails_base_rules & ~has_low_retention).alias("kept"),
            has_low_retention.alias("depleted"),
            size(removed_line_nos).cast("long").alias("n_removed_lines"),
            array_join(retained_lines, "\n").alias("clean_text"),
        )
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text metrics and quality rule results for all ``documents``, using ``source`` as the host.

    The cleaned text is replaced by its SHA-256 digest, ``clean_sha256``.
    """
    results = apply_quality_rules(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return results.withColumn("clean_sha256", sha2("clean_text", 256)).drop(
        "clean_text"
    )
