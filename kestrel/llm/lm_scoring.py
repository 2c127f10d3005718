"""Log-probabilities of documents under a language model learned from the same corpus.

The model reads a text word by word.  Words are predicted from their frequencies in the part of the
corpus that resembles the text, discounted; the freed mass goes to overall frequencies and to a
causal self-attention model over subwords, which gives every word a probability, seen or not.
Which part a text resembles is settled by the text: its probability is a mixture over the parts.

Word frequencies and the attention model's weights come from all training documents.  Chunks of documents send the hashes of their
distinct words to the tasks that count them and get the counts back, so a word that every
document has costs one entry a chunk, and no task needs the vocabulary of the corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.attention_lm import CONTEXT, MIXTURES, AttentionModel, log10_probabilities, log_shares, train, windows
from kestrel.llm.byte_bpe import read_ranks
from kestrel.llm.packing import _encoding
from kestrel.llm.tables import read_table
from kestrel.session import shared_dir

SAMPLE_DOCUMENTS = 1500
TRAINING_STEPS = 400
WINDOWS_PER_STEP = 128
LEARNING_RATE = 0.1
CONTINUED_RATE = 0.02
CONTINUED_WINDOWS = 512
DISCOUNT = 0.75
OVERALL_SHARE = 0.3
CHUNK_DOCUMENTS = 4000
_SLICE_WORDS = 200_000
_WEIGHT_PARTS = 16
_END = b"\n"


def _slices(texts: Iterable[bytes | None]) -> Iterator[list[list[bytes]]]:
    """Lower-cased words of each text and an end mark, in slices of documents."""
    held, size = [], 0
    for text in texts:
        held.append([*(text or b"").lower().split(), _END])
        size += len(held[-1])
        if size >= _SLICE_WORDS:
            yield held
            held, size = [], 0
    if held:
        yield held


@lru_cache(maxsize=1)
def _opens_word(rank_file: bytes) -> np.ndarray:
    """Whether each subword begins with a space."""
    encoding = _encoding(rank_file)
    return np.array([encoding.decode_single_token_bytes(i)[:1] == b" " for i in range(encoding.n_vocab)])


class _Words:
    """Numbers the distinct words it meets, from the end mark's 0, and keeps each one's subword ids."""

    def __init__(self, rank_file: bytes):
        self.encoding, self.opens_word = _encoding(rank_file), _opens_word(rank_file)
        self.numbers: dict[bytes, int] = {_END: 0}
        self.ids, self.lengths = [np.array([self.encoding.n_vocab])], [np.array([1])]

    def number(self, documents: list[list[bytes]]) -> np.ndarray:
        known, before = self.numbers, len(self.numbers)
        column = pa.array([w for words in documents for w in words], pa.binary()).dictionary_encode()
        numbers = np.array([known.setdefault(w, len(known)) for w in column.dictionary.to_pylist()], np.int64)
        if len(known) > before:
            self._spell(list(islice(known, before, None)))
        return numbers[column.indices.to_numpy()]

    def _spell(self, words: list[bytes]) -> None:
        text = b"".join(b" " + word for word in words).decode()
        if len(text.split()) == len(words):
            # Each space opens a word and a subword, so all words can be encoded in one call.
            ids = np.array(self.encoding.encode_ordinary(text), np.int64)
            lengths = np.diff(np.flatnonzero(self.opens_word[ids]), append=len(ids))
        else:  # some word holds white space beyond ASCII
            spelled = [self.encoding.encode_ordinary(" " + word.decode()) for word in words]
            ids, lengths = np.concatenate(spelled).astype(np.int64), np.array([len(x) for x in spelled])
        self.ids.append(ids)
        self.lengths.append(lengths)

    def hashes(self) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh64_intdigest, self.numbers), np.uint64, len(self.numbers))

    def subwords(self) -> tuple[np.ndarray, np.ndarray]:
        """All words' subword ids end to end, and how many each word has."""
        return np.concatenate(self.ids), np.concatenate(self.lengths)


def _spread(flat: np.ndarray, lengths: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The subword ids of the chosen words, end to end."""
    starts, n = (np.cumsum(lengths) - lengths)[chosen], lengths[chosen]
    return flat[np.repeat(starts - (np.cumsum(n) - n), n) + np.arange(int(n.sum()))]


def _spelled(words: _Words, flat: np.ndarray, lengths: np.ndarray, numbers: np.ndarray) -> list[np.ndarray]:
    """The subword ids of each document behind an end mark, for documents' words end to end."""
    ends = np.flatnonzero(numbers == 0)[:-1]
    cuts = np.cumsum(lengths[numbers])[ends]
    return [np.append(words.encoding.n_vocab, part) for part in np.split(_spread(flat, lengths, numbers), cuts)]


def _lessons(texts: Iterator[bytes], ranks: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Windows over all texts, as many at a time as ``TRAINING_STEPS`` take, and how often each subword occurs in them."""
    words, documents, size = _Words(ranks), [], 0
    blank = words.encoding.n_vocab + 1
    for slice_ in _slices(texts):
        numbers = words.number(slice_)
        documents += _spelled(words, *words.subwords(), numbers)
        size += sum(map(len, documents[-len(slice_):]))
        if size >= TRAINING_STEPS * WINDOWS_PER_STEP * CONTEXT:
            yield windows(documents), np.bincount(np.concatenate([d[1:] for d in documents]), minlength=blank)
            words, documents, size = _Words(ranks), [], 0
    if documents:
        yield windows(documents), np.bincount(np.concatenate([d[1:] for d in documents]), minlength=blank)


def _mean_weights(table: pa.Table) -> pa.Table:
    """Mean of some rows of a weight over the tasks; each row counts by how much a task learned about it."""
    total, learned = 0.0, 0.0
    for values, evidence in zip(table["values"], table["evidence"]):
        evidence = np.frombuffer(evidence.as_py(), np.float32)[:, None]
        total = total + np.frombuffer(values.as_py(), np.float32).reshape(len(evidence), -1) * evidence
        learned = learned + evidence
    return pa.table({"name": table["name"][:1], "part": table["part"][:1], "values": pa.array([(total / learned).astype(np.float32).tobytes()], pa.binary())})


def spread(texts: DataFrame, tasks: int) -> DataFrame:
    """``texts`` in at most ``tasks`` partitions.  They move between machines only if they come in too few to keep all cores busy."""
    if texts.rdd.getNumPartitions() < texts.sparkSession.sparkContext.defaultParallelism:
        return texts.repartition(tasks)
    return texts.coalesce(tasks)


def fit_attention(training: DataFrame, ranks: bytes) -> AttentionModel:
    """Fit the subword model's weights to all rows of ``training(text)``.

    About ``SAMPLE_DOCUMENTS`` different texts, chosen by their hash, give the weights a common
    start.  From there each task learns from all of its own texts, and the weights are averaged.
    """
    rows = training.count()
    chosen = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(min(1.0, SAMPLE_DOCUMENTS / max(1, rows)) * 1_000_000)
    texts = [row.text.encode() for row in training.filter(chosen).distinct().limit(2 * SAMPLE_DOCUMENTS).collect()]
    draw, sample, counts = np.random.default_rng(7), [], np.zeros(_encoding(ranks).n_vocab + 1, np.int64)
    for lesson, seen in _lessons(texts, ranks):
        sample.append(lesson)
        counts += seen
    sample = np.concatenate(sample) if sample else windows([])
    steps = TRAINING_STEPS if len(sample) else 0
    model = train([sample[draw.integers(0, len(sample), WINDOWS_PER_STEP)] for _ in range(steps)], counts, rate=LEARNING_RATE)
    context = training.sparkSession.sparkContext
    shared = context.broadcast(model.weights)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, known, draw = shared.value, counts.copy(), np.random.default_rng(7)
        texts = (text.as_py() for batch in batches for text in batch[0].cast(pa.binary()))
        for lesson, seen in _lessons(texts, ranks):
            known += seen
            lesson = draw.permutation(lesson)
            steps = [lesson[at:at + CONTINUED_WINDOWS] for at in range(0, len(lesson), CONTINUED_WINDOWS)]
            weights = train(steps, known, rate=CONTINUED_RATE, start=weights).weights
        learned = (known - counts + 1e-3).astype(np.float32)
        if weights is shared.value:
            return
        for name, weight in weights.items():
            # Rows of these two belong to subwords, which not every partition has; the others are learned from all.
            by_subword = {"embed": weight, "reweight": weight.T}.get(name)
            parts = [(weight, learned.sum(keepdims=True))] if by_subword is None else zip(
                np.array_split(by_subword, _WEIGHT_PARTS), np.array_split(learned, _WEIGHT_PARTS))
            for part, (values, evidence) in enumerate(parts):
                yield pa.RecordBatch.from_pydict({
                    "name": [name], "part": [part], "values": pa.array([values.tobytes()], pa.binary()),
                    "evidence": pa.array([evidence.tobytes()], pa.binary())})

    tasks = max(context.defaultParallelism, rows // CHUNK_DOCUMENTS)
    learned = spread(training, tasks).mapInArrow(learn, "name string, part long, values binary, evidence binary")
    means = learned.groupBy("name", "part").applyInArrow(_mean_weights, "name string, part long, values binary")
    found = {}
    for row in sorted(means.collect(), key=lambda row: row["part"]):
        found.setdefault(row["name"], []).append(np.frombuffer(row["values"], np.float32))
    for name, parts in found.items():
        shape = model.weights[name].shape
        flat = np.concatenate(parts)
        model.weights[name] = np.ascontiguousarray(flat.reshape(shape[::-1]).T) if name == "reweight" else flat.reshape(shape)
    return model


def score_documents(docs: DataFrame, training: Column, rank_path: str | None = None) -> DataFrame:
    """``doc_id``, ``trained``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` for each row of ``docs(doc_id, text)``.

    ``training`` says which rows the model learns from.  Tokens are the words between ASCII white
    space with A-Z lower-cased, and one end mark.  ``score`` is the log10 probability of the
    document's tokens under the model, ``base_score`` that under smoothed word frequencies alone;
    ``n_known`` tokens occur in the training documents.  A null text counts as empty.
    """
    shared_dir(docs.sparkSession)
    ranks = read_ranks(rank_path)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), training.alias("trained"))
    model = fit_attention(docs.filter("trained").select("text"), ranks)
    affinity = np.log(model.distributions()).T.astype(np.float32)
    chunks = max(1, docs.count() // CHUNK_DOCUMENTS)
    dealt = docs.withColumn("_chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)))
    edges = np.array([(i << 64) // chunks for i in range(chunks)], np.uint64)

    def send(table: pa.Table) -> pa.Table:
        texts, trained = table["text"].cast(pa.binary()).to_pylist(), np.array(table["trained"].to_pylist())
        words, entries, first = _Words(ranks), [], 0
        slices = [(words.number(documents), np.array([len(d) for d in documents])) for documents in _slices(texts)]
        flat, lengths = words.subwords()
        likely = np.add.reduceat(affinity[flat], np.cumsum(lengths) - lengths)
        for numbers, sizes in slices:
            part = np.add.reduceat(likely[numbers], np.cumsum(sizes) - sizes).argmax(axis=1)
            learn = np.repeat(trained[first:first + len(sizes)], sizes)
            entries.append((numbers * MIXTURES + np.repeat(part, sizes))[learn])
            first += len(sizes)
        cells, counts = np.unique(np.concatenate(entries), return_counts=True)
        unseen = np.setdiff1d(np.arange(len(words.numbers)), cells // MIXTURES) * MIXTURES
        times = np.bincount(cells // MIXTURES, counts, len(lengths))
        subwords = np.bincount(flat, np.repeat(times, lengths), len(affinity)).astype(np.int64)
        cells, counts = np.append(cells, unseen), np.append(counts, np.zeros_like(unseen))
        hashes = words.hashes()[cells // MIXTURES]
        order = np.lexsort((cells % MIXTURES, hashes))
        hashes, cells, counts = hashes[order], cells[order], counts[order]
        bounds = np.append(np.searchsorted(hashes, edges), len(hashes))
        pack = lambda values, kind: pa.array([values[a:b].astype(kind).tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())
        return pa.table({
            "range": np.arange(chunks), "_chunk": np.full(chunks, table["_chunk"][0].as_py()),
            "hashes": pack(hashes, np.uint64), "parts": pack(cells % MIXTURES, np.uint8), "counts": pack(counts, np.uint32),
            "subwords": pa.array([part.tobytes() for part in np.array_split(subwords, chunks)], pa.binary())})

    def count(table: pa.Table) -> pa.Table:
        hashes = [np.frombuffer(x, np.uint64) for x in table["hashes"].to_pylist()]
        words, where = np.unique(np.concatenate(hashes), return_inverse=True)
        parts = np.frombuffer(b"".join(table["parts"].to_pylist()), np.uint8)
        counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.uint32)
        totals = np.bincount(where * MIXTURES + parts, counts, len(words) * MIXTURES).reshape(-1, MIXTURES).astype(np.uint32)
        answers = [zlib.compress(totals[np.searchsorted(words, np.unique(h))].tobytes(), 1) for h in hashes]
        sums = np.concatenate((totals.sum(axis=0), (totals > 0).sum(axis=0), [(totals.sum(axis=1) > 0).sum()]))
        subwords = sum(np.frombuffer(x, np.int64) for x in table["subwords"].to_pylist())
        return pa.table({
            "_chunk": pa.array([*table["_chunk"].to_pylist(), None], pa.int64()),
            "range": pa.array([*table["range"].to_pylist(), table["range"][0].as_py()], pa.int64()),
            "counts": pa.array([*answers, None], pa.binary()),
            "sums": pa.array([*[None] * len(answers), sums.astype(int).tolist()], pa.list_(pa.int64())),
            "subwords": pa.array([*[None] * len(answers), subwords.tolist()], pa.list_(pa.int64()))})

    answers = (
        dealt.groupBy("_chunk").applyInArrow(send, "range long, _chunk long, hashes binary, parts binary, counts binary, subwords binary")
        .groupBy("range").applyInArrow(count, "_chunk long, range long, counts binary, sums array<long>, subwords array<long>").checkpoint()
    )
    sums = np.zeros(2 * MIXTURES + 1)
    for at, n in answers.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col")).collect():
        sums[at] = n
    part_tokens, part_words, vocabulary = sums[:MIXTURES], sums[MIXTURES:-1], sums[-1]
    train_tokens = int(part_tokens.sum())
    # Each range counted its share of the subwords; together they are as many as the vocabulary has.
    counted = answers.filter("_chunk IS NULL").select("range", F.posexplode("subwords")).orderBy("range", "pos").toPandas()
    if len(counted):
        model.log_frequency = log_shares(counted["col"].to_numpy())
    tables = model.tables()
    shared = docs.sparkSession.sparkContext.broadcast(tables)

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        words = _Words(ranks)
        slices = [words.number(documents) for documents in _slices(table["text"].cast(pa.binary()).to_pylist())]
        flat, lengths = words.subwords()
        order = np.argsort(words.hashes())
        replies = sorted(zip(answers["range"].to_pylist(), answers["counts"].to_pylist()))
        counts = np.empty((len(order), MIXTURES), np.uint32)
        counts[order] = np.frombuffer(b"".join(zlib.decompress(x) for _, x in replies), np.uint32).reshape(-1, MIXTURES)
        overall = counts.sum(axis=1, dtype=np.float64)
        tokens = np.maximum(part_tokens, 1)
        own = np.maximum(counts - DISCOUNT, 0) / tokens
        # A part without words leaves everything to the back-off.
        freed = np.where(part_tokens > 0, DISCOUNT * part_words / tokens, 1)
        prior = np.log10((counts[0] + 0.1) / (overall[0] + 0.1 * MIXTURES))
        opens = np.append(words.opens_word, True)
        n_tokens, n_known, base, scores = [], [], [], []
        for numbers in slices:
            ends = np.flatnonzero(numbers == 0) + 1
            starts = np.append(0, ends[:-1])
            documents = _spelled(words, flat, lengths, numbers)
            n = lengths[numbers]
            spelled = 10 ** np.add.reduceat(log10_probabilities(shared.value, documents, opens), np.cumsum(n) - n)
            share = OVERALL_SHARE if train_tokens else 0
            backoff = share * overall[numbers] / max(train_tokens, 1) + (1 - share) * spelled
            logs = np.add.reduceat(np.log10(np.maximum(own[numbers] + freed * backoff[:, None], 1e-300)), starts) + prior
            best = logs.max(axis=1)
            scores.append(best + np.log10((10 ** (logs - best[:, None])).sum(axis=1)))
            base.append(np.add.reduceat(np.log10(overall + 0.1)[numbers], starts)
                        - (ends - starts) * np.log10(train_tokens + 0.1 * (vocabulary + 1)))
            n_tokens.append(ends - starts)
            n_known.append(np.add.reduceat((overall > 0)[numbers].astype(np.int64), starts))
        return pa.table({
            "doc_id": table["doc_id"], "trained": table["trained"], "n_tokens": np.concatenate(n_tokens),
            "n_known": np.concatenate(n_known), "train_tokens": np.full(len(table), train_tokens),
            "base_score": np.concatenate(base), "score": np.concatenate(scores)})

    schema = "doc_id long, trained boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return dealt.groupBy("_chunk").cogroup(answers.filter("_chunk IS NOT NULL").groupBy("_chunk")).applyInArrow(score, schema)


def document_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents by a model that learns from nine tenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    scored = score_documents(read_table(spark, tables_dir, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
