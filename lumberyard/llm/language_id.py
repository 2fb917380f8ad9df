"""Language identification: sparse multinomial logistic regression on character n-grams.

Texts become TF-IDF vectors of hashed character n-grams.  The document frequencies cover
the whole training corpus; the weights are fitted on a bounded sample of each language with
follow-the-regularised-leader (FTRL-proximal), whose elastic-net penalty leaves most
weights at zero.  A temperature fitted on sampled documents the weights have not seen
calibrates the scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumberyard.sources.tables import read_table

UNKNOWN = "und"
BITS = 15
ORDERS = (1, 2, 3)
BLOCK_CHARS = 1_000_000
HAS_LETTER = r"\p{L}"


def _codes(text: str) -> np.ndarray:
    """Code points of a lower-case text with every non-letter run as one blank."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    letter = (codes > 127) | ((codes >= 97) & (codes <= 122))
    codes = np.where(letter, codes, 32)
    return codes[letter | np.concatenate([[True], letter[:-1]])] if len(codes) else codes


def term_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of a text and how often each occurs.  Long texts are read in
    blocks, so memory does not follow their length."""
    counts = np.zeros(1 << BITS, np.int64)
    for start in range(0, len(text), BLOCK_CHARS):
        codes = _codes(text[start:start + BLOCK_CHARS + max(ORDERS) - 1]).astype(np.uint32)
        rolled = np.zeros(len(codes), np.uint32)
        for order in range(1, max(ORDERS) + 1):
            if len(codes) < order:
                break
            rolled = rolled[:len(codes) - order + 1] * np.uint32(0x01000193) + codes[order - 1:] + np.uint32(order)
            if order in ORDERS:
                hashed = (rolled * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
                counts += np.bincount(hashed, minlength=1 << BITS)
    terms = np.flatnonzero(counts)
    return terms, counts[terms]


@dataclass
class Model:
    """Weights of the terms that kept any (``slots`` maps a term to its row)."""
    labels: list[str]
    idf: np.ndarray
    slots: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def logits(self, text: str) -> np.ndarray:
        terms, values = _vector(*term_counts(text), self.idf)
        return values @ self.weights[self.slots[terms]] + self.bias

    def predict(self, text: str) -> tuple[str, float]:
        shares = _softmax(self.logits(text) / self.temperature)
        best = int(shares.argmax())
        return self.labels[best], float(shares[best])


def _vector(terms: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values = (1 + np.log(counts)) * idf[terms]
    size = np.sqrt((values ** 2).sum())
    return terms, values / size if size else values


def _softmax(logits: np.ndarray) -> np.ndarray:
    shares = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return shares / shares.sum(axis=-1, keepdims=True)


def fit_ftrl(vectors: list[tuple[np.ndarray, np.ndarray]], targets: np.ndarray, n_labels: int, epochs: int,
             alpha: float = 1.0, beta: float = 1.0, l1: float = 0.02, l2: float = 0.02) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias by FTRL-proximal steps, one document at a time."""
    z = np.zeros(((1 << BITS) + 1, n_labels))
    n = np.zeros_like(z)

    def weights(rows: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[rows]) * np.maximum(np.abs(z[rows]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[rows])) / alpha + l2)

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(vectors)):
            terms, values = vectors[i]
            terms, values = np.append(terms, 1 << BITS), np.append(values, 1.0)
            current = weights(terms)
            error = _softmax(values @ current)
            error[targets[i]] -= 1
            gradient = values[:, None] * error
            squares = gradient ** 2
            z[terms] += gradient - (np.sqrt(n[terms] + squares) - np.sqrt(n[terms])) / alpha * current
            n[terms] += squares
    fitted = weights(slice(None))
    return fitted[:-1], fitted[-1]


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """The temperature at which held-back documents are most likely."""
    grid = np.geomspace(0.05, 20, 121)
    rows = np.arange(len(targets))
    loss = [-np.log(np.maximum(_softmax(logits / t)[rows, targets], 1e-12)).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def document_frequencies(docs: DataFrame, text: str) -> tuple[np.ndarray, int]:
    """In how many documents each hashed n-gram occurs, over all documents.  Tasks send
    one row of partial sums each, of fixed size."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, total = np.zeros(1 << BITS, np.int64), 0
        for batch in batches:
            for value in batch["text"]:
                seen[term_counts(value)[0]] += 1
                total += 1
        terms = np.append(np.flatnonzero(seen), -1)
        yield pd.DataFrame({"term": terms, "docs": np.append(seen[terms[:-1]], total)})

    rows = (docs.select(F.col(text).alias("text")).where("text IS NOT NULL").mapInPandas(count, "term long, docs long")
            .groupBy("term").agg(F.sum("docs").alias("docs")).toPandas())
    found = np.zeros((1 << BITS) + 1, np.int64)
    found[rows["term"]] = rows["docs"]
    return found[:-1], int(found[-1])


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = pd.DataFrame([term_counts(t) for t in batch["text"]], columns=["terms", "counts"], index=batch.index, dtype="object")
        yield batch[["at", "label", "rank"]].join(found)


def fit(docs: DataFrame, key: str, text: str, label: str, sample: int = 4000, epochs: int = 3) -> Model | None:
    """Fit a model on the rows of ``docs`` that have a text with a letter and a label.

    Document frequencies cover all of them; the weights and the temperature use a
    random but repeatable sample (chosen by a hash of ``key`` and text) of about ``sample``
    documents.  Every label has an equal part in it, or all its documents if they are
    fewer, and at least one.  A fifth of each label's part is for the temperature.  Of a sampled
    text only its n-gram counts, which do not grow with its length, leave the task.  Without
    any such row there is no model."""
    usable = (docs.where(F.col(label).isNotNull() & F.col(text).rlike(HAS_LETTER))
              .select(F.col(text).alias("text"), F.col(label).cast("string").alias("label"),
                      F.xxhash64(F.lit("sample"), key, text).alias("at")))
    counts = {row["label"]: row["count"] for row in usable.groupBy("label").count().collect()}
    if not counts:
        return None
    part, left = 1, sample
    for done, count in enumerate(sorted(counts.values())):
        part = max(1, left // (len(counts) - done))
        if count > part:
            break
        left -= count
    # Hashes are spread evenly: these limits let slightly more than the part through.
    limits = {name: min(2 ** 63 - 1, int((part + 6 * part ** 0.5 + 20) / count * 2 ** 64) - 2 ** 63)
              for name, count in counts.items()}
    limit = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair])
    rank = F.row_number().over(Window.partitionBy("label").orderBy("at", "text")) - 1
    drawn = usable.where(F.col("at") <= F.element_at(limit, F.col("label"))).withColumn("rank", rank).where(F.col("rank") < part)
    chosen = drawn.mapInPandas(_counted, "at long, label string, rank int, terms array<int>, counts array<long>").toPandas()
    chosen = chosen.sort_values(["at", "label", "rank"])
    # Documents for the temperature come first; a label's only document is for the weights.
    last = (chosen["rank"] % 5 != 1).to_numpy()
    chosen, held = chosen.iloc[np.argsort(last, kind="stable")], int((~last).sum())
    seen, total = document_frequencies(usable, "text")
    idf = np.log((1 + total) / (1 + seen)) + 1
    labels = sorted(chosen["label"].unique())
    targets = np.searchsorted(labels, chosen["label"])
    vectors = [_vector(np.asarray(terms), np.asarray(counts), idf) for terms, counts in zip(chosen["terms"], chosen["counts"])]
    weights, bias = fit_ftrl(vectors[held:], targets[held:], len(labels), epochs)
    used = np.flatnonzero(weights.any(axis=1))
    slots = np.zeros(1 << BITS, np.int32)
    slots[used] = np.arange(1, len(used) + 1)
    model = Model(labels, idf.astype(np.float32), slots,
                  np.vstack([np.zeros(len(labels)), weights[used]]).astype(np.float32), bias)
    if held:
        logits = np.array([v @ model.weights[slots[t]] + bias for t, v in vectors[:held]])
        model.temperature = fit_temperature(logits, targets[:held])
    return model


def with_language(docs: DataFrame, model: Model | None, text: str = "text", into: str = "lang_pred",
                  score: str = "score") -> DataFrame:
    """``docs`` with the predicted language and its calibrated probability.

    A text that is null or has no letter is ``und`` with score 0, as is every text when
    there is no model.  Columns already named ``into`` or ``score`` are replaced; other
    columns and repeated rows stay as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        fitted = shared.value
        for batch in batches:
            rows = [(UNKNOWN, 0.0) if t is None or fitted is None else fitted.predict(t) for t in batch]
            yield pd.DataFrame(rows, columns=["lang", "score"])

    known = F.when(F.col(text).rlike(HAS_LETTER), F.col(text))
    return (docs.withColumn("_predicted", predict(known))
            .withColumns({into: F.col("_predicted.lang"), score: F.col("_predicted.score")}).drop("_predicted"))


def is_held_out(key: str) -> Column:
    """A repeatable quarter of the documents that models do not learn from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter is held out from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = fit(docs.where(~is_held_out("doc_id")), "doc_id", "text", "lang")
    return (with_language(docs.select("doc_id", "text"), model)
            .select("doc_id", is_held_out("doc_id").alias("held_out"), "lang_pred", "score"))
