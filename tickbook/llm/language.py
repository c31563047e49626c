"""Language identification: predict the language whose model encodes a text in the fewest bits."""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbook.llm.batches import BatchFunction, apply_batch_udf
from tickbook.llm.columns import text_or_empty, with_struct_fields
from tickbook.llm.ppm import NGRAM_BATCH_SIZE, MAX_ORDER, ContextTree, iter_byte_ngrams
from tickbook.sources.scratch import materialize

UNDETERMINED = "und"
ORDER = 3
TRAINING_BYTES = 4 * 1024**2
MAX_LANGUAGES = 10_000
MAX_MODEL_GRAMS = 8_000_000
MIN_SCORE = 0.65
# Above this, the encoding is larger than the raw text, so the model does not fit the language.
MAX_BITS_PER_BYTE = 8.0
PREDICTION = "lang_pred string, score double, bits_per_byte double"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language n-grams, each with ``order`` context bytes, and their counts."""

    order: int
    counts: Mapping[str, tuple[np.ndarray, np.ndarray]]


def _contains_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _iter_ngram_batches(
    texts: Iterable[bytes], order: int
) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Yield bounded batches of n-gram chunks, with the index of each chunk's source text."""
    text_indices, chunks, batch_size = [], [], 0
    for text_index, text in enumerate(texts):
        for chunk in iter_byte_ngrams(text, order):
            text_indices.append(text_index)
            chunks.append(chunk)
            batch_size += len(chunk)
            if batch_size >= NGRAM_BATCH_SIZE:
                yield text_indices, chunks
                text_indices, chunks, batch_size = [], [], 0
    if chunks:
        yield text_indices, chunks


def _training_sample(docs: DataFrame, byte_budget: int) -> DataFrame:
    """Sample each language's distinct texts in hash order until the byte budget is reached."""
    labelled = docs.where(F.col("lang").isNotNull() & _contains_letter()).select(
        "lang",
        "text",
        F.octet_length("text").alias("size"),
        (F.shiftrightunsigned(F.xxhash64("text"), 11) / 2**53).alias("draw"),
    )
    # Downsample first, with headroom, so only a small multiple of the budget is shuffled.
    rates = labelled.groupBy("lang").agg(
        F.greatest(F.min("draw"), 2 * byte_budget / F.sum("size")).alias("rate")
    )
    rates = materialize(rates, "sampling-rates")
    if rates.count() > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values, so it cannot hold languages"
        )
    sampled = labelled.join(F.broadcast(rates), "lang").where("draw <= rate")
    cumulative_bytes = F.sum("size").over(Window.partitionBy("lang").orderBy("draw"))
    ranked = sampled.distinct().withColumn("before", cumulative_bytes - F.col("size"))
    return ranked.where(F.col("before") < byte_budget).select(
        "lang", F.col("text").cast("binary")
    )


def train(
    docs: DataFrame, order: int = ORDER, training_bytes: int = TRAINING_BYTES
) -> LanguageModel:
    """Train a model by counting n-grams in labelled documents, using only ``text`` and ``lang``.

    Each language is trained on whole, distinct texts until ``training_bytes`` is reached; the
    sample depends only on the texts. Rows with no label or no letters are skipped, and the model
    is empty if no rows remain. Raises ``ValueError`` if the model is too large to broadcast.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}")

    def count_ngrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for _, chunks in _iter_ngram_batches(texts, order):
                    ngrams, counts = np.unique(
                        np.concatenate(chunks), return_counts=True
                    )
                    yield pd.DataFrame({"lang": lang, "gram": ngrams, "count": counts})

    partial_counts = _training_sample(docs, training_bytes).mapInPandas(
        count_ngrams, "lang string, gram bigint, count bigint"
    )
    total_counts = partial_counts.groupBy("lang", "gram").agg(
        F.sum("count").alias("count")
    )
    table = total_counts.limit(MAX_MODEL_GRAMS + 1).toArrow()
    if table.num_rows > MAX_MODEL_GRAMS:
        raise ValueError(
            "the model is too large to broadcast; lower its order or training bytes"
        )
    by_lang = table.to_pandas().groupby("lang")
    return LanguageModel(
        order,
        {
            lang: (pdf["gram"].to_numpy(), pdf["count"].to_numpy())
            for lang, pdf in by_lang
        },
    )


def _code_lengths(
    texts: list[bytes], trees: list[ContextTree], order: int
) -> np.ndarray:
    """Return each text's bit length under each tree, scoring distinct n-grams once per batch."""
    bits = np.zeros((len(texts), len(trees)))
    for text_indices, chunks in _iter_ngram_batches(texts, order):
        codes, ngrams = pd.factorize(np.concatenate(chunks))
        starts = np.cumsum([0, *map(len, chunks[:-1])])
        for column, tree in zip(bits.T, trees, strict=True):
            np.add.at(
                column,
                text_indices,
                np.add.reduceat(tree.code_lengths(ngrams)[codes], starts),
            )
    return bits


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    order = model.order
    languages = sorted(model.counts)
    counts = docs.sparkSession.sparkContext.broadcast(
        [model.counts[lang] for lang in languages]
    )

    def build_predictor() -> BatchFunction:
        trees = [ContextTree(*lang_counts, order) for lang_counts in counts.value]

        def predict(values: pa.Array) -> tuple[list, list, list]:
            texts = values.to_pylist()
            labels, scores, bits_per_byte = [], [], []
            for text, bits in zip(
                texts, _code_lengths(texts, trees, order), strict=True
            ):
                can_predict = bool(text and trees)
                labels.append(languages[bits.argmin()] if can_predict else UNDETERMINED)
                scores.append(
                    1 / np.exp2(bits.min() - bits).sum() if can_predict else 0.0
                )
                bits_per_byte.append(bits.min() / len(text) if can_predict else None)
            return labels, scores, bits_per_byte

        return predict

    text_col = F.when(_contains_letter(), F.col("text")).otherwise("")
    return apply_batch_udf(docs, build_predictor, PREDICTION, text_col.cast("binary"))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its ``score`` and the ``bits_per_byte`` of the whole ``text``.

    The score is the language's posterior probability given the code lengths, with equal priors.
    Ties are broken by language name. A text that is null or has no letters gets ``und``, score 0
    and a null ``bits_per_byte``, as does every text if the model is empty. All rows are returned,
    including duplicates, and the added columns overwrite existing columns of the same name.
    """
    return with_struct_fields(docs, _predict_language(docs, model))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Iterable[str] | None = None,
    min_score: float = MIN_SCORE,
    max_bits_per_byte: float = MAX_BITS_PER_BYTE,
) -> DataFrame:
    """Keep rows, unchanged, that confidently match ``languages`` (default: all in the model)."""
    target_languages = list(model.counts if languages is None else languages)
    predictions = identify_language(
        docs.select("text", F.struct("*").alias("document")), model
    )
    return predictions.where(
        F.col("lang_pred").isin(target_languages)
        & (F.col("score") >= min_score)
        & (F.col("bits_per_byte") <= max_bits_per_byte)
    ).select("document.*")
