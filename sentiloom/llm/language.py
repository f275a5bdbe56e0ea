"""Language identification by averaged hashed subword embeddings.

A text is the average of the embeddings of its byte n-grams, hashed into a fixed number of
buckets; a linear softmax on the average gives the language.  Both are trained by stochastic
gradient descent in numpy on a bounded sample of labelled texts.  Shuffled copies of some of them stand for
all that is in no known language and are learned as a class of their own, which takes the score from such texts.
A held-back part of the sample sets the temperature of the scores and the score below which a text is rejected.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiloom.llm.arrow_batches import text_slices, texts_of
from sentiloom.llm.span_hash import BYTE_VALUES, mix

BUCKETS = 1 << 16
ORDERS = (2, 3, 4)
DIMENSIONS = 16
#: Labelled texts that a model learns from, in all; the sample is drawn evenly from the languages.
SAMPLE = 4000
#: Distinct n-grams of all these texts together; of longer texts there are fewer in the sample, so that it fits in memory.
SAMPLE_NGRAMS = 6_000_000
EPOCHS = 6
#: Share of held-back texts that may score under the rejection threshold.
REJECTED_SHARE = 0.001
UNKNOWN = "und"
#: Bytes hashed in one pass.
_BLOCK = 1 << 18

# Digits, punctuation and white space all become one space.
_LETTERS = np.where(np.isin(np.arange(256), [*range(97, 123), *range(128, 256)]), np.arange(256), 32).astype(np.uint8)


def _ngrams(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order: where n-grams begin in ``data`` and their buckets.

    N-grams span at most one edge of a word, and none reaches beyond a zero byte.
    """
    letter = data > 32
    values = BYTE_VALUES[data]
    for n in ORDERS:
        if len(data) < n:
            continue
        count = len(data) - n + 1
        total = values[:count].copy()
        whole = data[:count] > 0
        letters = letter[:count].astype(np.int8)
        for k in range(1, n):
            total = total * np.uint64(0x9E3779B97F4A7C15) + values[k : count + k]
            whole &= data[k : count + k] > 0
            letters += letter[k : count + k]
        at = np.flatnonzero(whole & (letters >= n - 1))
        yield at, (mix(total[at] + np.uint64(n)) & np.uint64(BUCKETS - 1)).astype(np.int64)


def _letters_of(text: str) -> np.ndarray:
    return _LETTERS[np.frombuffer(f" {text.lower()} ".encode(), np.uint8)]


def has_letters(text: str) -> bool:
    return any(map(str.isalpha, text))


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text's n-grams and the share of each."""
    data, counts = _letters_of(text), np.zeros(BUCKETS)
    for start in range(0, len(data), _BLOCK):
        # Blocks overlap so that no n-gram of the longest order is lost.
        for n, (at, buckets) in zip(ORDERS, _ngrams(data[start : start + _BLOCK + max(ORDERS) - 1])):
            counts += np.bincount(buckets[at < _BLOCK], minlength=BUCKETS)
    used = np.flatnonzero(counts)
    return used, counts[used] / max(1.0, counts.sum())


def shuffled(text: str) -> str:
    """The text's characters in another order, always the same one."""
    return "".join(np.random.default_rng(zlib.crc32(text.encode())).permutation(list(text)))


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    """What prediction needs: each bucket's contribution to the score of each language and, last, of none."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    least_score: float = 0.0

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probability of each language for each text."""
        pieces = [_letters_of(t) for t in texts]
        sums, counts = np.zeros((len(texts), len(self.bias))), np.zeros(len(texts))
        # Zero bytes part the texts.
        data = np.concatenate([x for p in pieces for x in (p, np.zeros(1, np.uint8))])
        owner_ends = np.cumsum([len(p) + 1 for p in pieces])
        for start in range(0, len(data), _BLOCK):
            for at, buckets in _ngrams(data[start : start + _BLOCK + max(ORDERS) - 1]):
                inside = at < _BLOCK
                at, buckets = at[inside] + start, buckets[inside]
                if not len(at):
                    continue
                first, last = np.searchsorted(owner_ends, [at[0], at[-1]], "right")
                edges = np.searchsorted(at, np.concatenate([[0], owner_ends])[first : last + 1])
                edges[0] = 0
                sizes = np.diff(np.append(edges, len(at)))
                filled = np.flatnonzero(sizes)
                sums[first + filled] += np.add.reduceat(self.table[buckets], edges[filled], axis=0)
                counts[first : last + 1] += sizes
        return _softmax(sums / np.maximum(counts, 1)[:, None] + self.bias)[:, : len(self.languages)]


def fit(samples: list[tuple[np.ndarray, np.ndarray]], labels: list[str | None]) -> LanguageModel:
    """Train on the :func:`features` of labelled texts; every fifth one is held back for calibration.

    The label None marks texts in no language.
    """
    languages = sorted(set(labels) - {None})
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 1)), np.zeros(1))
    classes = [*languages, None] if None in labels else languages
    target = np.array([classes.index(x) for x in labels])
    random = np.random.default_rng(7)
    order = random.permutation(len(labels))
    held, learned = order[::5], np.setdiff1d(order, order[::5]) if len(order) > 1 else order
    embedding = random.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    weights, bias = random.normal(0, 0.1, (DIMENSIONS, len(classes))), np.zeros(len(classes))
    steps, done = EPOCHS * len(learned), 0
    for _ in range(EPOCHS):
        for i in random.permutation(learned):
            rate = 1.0 - done / steps
            done += 1
            buckets, share = samples[i]
            average = share @ embedding[buckets]
            error = _softmax(average @ weights + bias)
            error[target[i]] -= 1
            back = weights @ error
            weights -= rate * np.outer(average, error)
            bias -= 0.1 * rate * error
            # The share of a bucket is small, so embeddings move by a larger rate.
            embedding[buckets] -= 20 * rate * share[:, None] * back
    table = embedding @ weights
    raw = np.array([samples[i][1] @ table[samples[i][0]] + bias for i in held])
    # The temperature that makes the held-back labels likeliest.
    likelihood = {t: np.log(_softmax(raw / t)[np.arange(len(held)), target[held]] + 1e-12).mean() for t in np.geomspace(0.2, 5, 33)}
    heat = max(likelihood, key=likelihood.get)
    best = _softmax(raw / heat)[:, : len(languages)].max(axis=1)
    known = target[held] < len(languages)
    # Midway between texts in no language and known ones, or where these overlap, under nearly all known texts.
    least = float(np.quantile(best[known], REJECTED_SHARE)) if known.any() else 0.0
    if not known.all():
        least = min(least, (least + float(np.quantile(best[~known], 1 - REJECTED_SHARE))) / 2)
    return LanguageModel(languages, (table / heat).astype(np.float32), bias / heat, least)


def learn(labelled: DataFrame) -> LanguageModel:
    """A model from about ``SAMPLE`` rows of ``labelled`` (doc_id, text, lang), chosen by a hash of their id.

    Fewer rows are taken where they would hold more than about ``SAMPLE_NGRAMS`` different n-grams each by itself.
    Rows without a language are passed over.  A third of the texts are also learned from in shuffled form.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    # A text has about one n-gram a byte that it did not have before, and no more than there are buckets.
    ngrams = F.sum(F.least(F.octet_length("text"), F.lit(BUCKETS)).cast("double"))
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("texts"), ngrams.alias("ngrams")).collect()
    if not sizes:
        return fit([], [])
    share = {
        r["lang"]: min(1.0, SAMPLE / len(sizes) / r["texts"], SAMPLE_NGRAMS / len(sizes) / max(r["ngrams"], 1.0)) for r in sizes
    }
    bound = F.create_map(*[F.lit(x) for pair in share.items() for x in pair])[F.col("lang")]
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts, ids, langs = texts_of(batch), batch.column("doc_id").to_pylist(), batch.column("lang").to_pylist()
            rows = [(i, lang, *features(t)) for i, lang, t in zip(ids, langs, texts)]
            rows += [(i, None, *features(shuffled(t))) for i, t in zip(ids, texts) if zlib.crc32(t.encode()) % 3 == 0 and has_letters(t)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([i for i, *_ in rows], pa.int64()),
                    pa.array([lang for _, lang, *_ in rows], pa.string()),
                    pa.array([b.astype("<u2").tobytes() for *_, b, _ in rows], pa.binary()),
                    pa.array([s.astype("<f4").tobytes() for *_, s in rows], pa.binary()),
                ],
                names=["doc_id", "lang", "buckets", "share"],
            )

    chosen = labelled.where(draw < bound).select("doc_id", "text", "lang")
    rows = chosen.mapInArrow(run, "doc_id long, lang string, buckets binary, share binary").collect()
    rows.sort(key=lambda r: (r.doc_id is None, r.doc_id, r.buckets))
    samples = [(np.frombuffer(r.buckets, "<u2"), np.frombuffer(r.share, "<f4")) for r in rows]
    return fit(samples, [r.lang for r in rows])


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``accepted`` for each row, from its text alone.

    A text that is null or has no letter gets the language ``und``, score 0 and is not accepted; neither is
    one that scores lower than nearly all texts of known languages.  A model that has learned no language calls every text
    ``und``, scores it 0 and accepts what has letters.  Repeated rows give repeated results, an empty table gives none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            columns = [batch.column("doc_id").cast(pa.int64()), *map(pa.array, _judged(shared.value, texts_of(batch)))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang_pred", "score", "accepted"])

    schema = "doc_id long, lang_pred string, score double, accepted boolean"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _judged(model: LanguageModel, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Language, score and acceptance of each text."""
    lettered = np.array([has_letters(t) for t in texts])
    if not model.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts)), lettered
    scores = model.scores(texts)
    best = np.where(lettered, scores.max(axis=1), 0.0)
    names = [model.languages[i] if ok else UNKNOWN for i, ok in zip(scores.argmax(axis=1), lettered)]
    return names, best, lettered & (best >= model.least_score)


def for_learning() -> Column:
    """Whether a document may be learned from; the others, a third, measure accuracy."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(3)) != 1


def keep_known(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose language is recognised, columns unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(learn(docs.where(for_learning())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            _, _, accepted = _judged(shared.value, texts_of(batch))
            yield batch.filter(pa.array(accepted))

    return docs.mapInArrow(run, docs.schema)
