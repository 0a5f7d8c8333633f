"""Quality of documents by co-training a text view and a metadata view."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drivescope.llm.tables import bounded_sample, stored

SAMPLE_DOCS = 20_000
SOURCES, LANGUAGES = 64, 16
PARTS = 64
LOOKS, FACTS = 11, SOURCES + LANGUAGES + 2  # columns of the two views
_COMMON = np.frombuffer(b".,;:'\"-()?", np.uint8)
_SYMBOLS = np.frombuffer(b"!#$%&*+/<=>@[\\]^_`{|}~", np.uint8)


def text_view(text: str | None) -> np.ndarray:
    """What a whole text looks like: repetition, symbols, capitals, digits, word lengths."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return np.zeros(LOOKS)
    n, size = len(words), len(raw)
    of = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) / size
    symbols = of[_SYMBOLS]
    return np.array([
        1.0,
        sum(map(eq, words, words[1:])) / n,
        np.log1p(len(set(words))) / np.log1p(n),
        min(size / n, 50.0),
        of[65:91].sum(),
        of[48:58].sum(),
        of[_COMMON].sum(),
        symbols.sum(),
        symbols.max(),
        of[9:14].sum(),
        of[:9].sum() + of[14:32].sum(),
    ])


def metadata_view(source: str | None, lang: str | None, n_chars: int | None) -> np.ndarray:
    """What is known about a document without its text: source, language and length."""
    x = np.zeros(FACTS)
    x[crc32((source or "").encode()) % SOURCES] = 1
    x[SOURCES + crc32((lang or "").encode()) % LANGUAGES] = 1
    x[-2] = np.log1p(max(0, n_chars or 0))
    x[-1] = x[-2] ** 2
    return x


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class Logistic:
    """Logistic regression on standardised columns."""

    centre: np.ndarray
    spread: np.ndarray
    weight: np.ndarray

    def _columns(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(x)), np.clip((x - self.centre) / self.spread, -8, 8)])

    def logit(self, x: np.ndarray) -> np.ndarray:
        return np.clip(self._columns(x) @ self.weight, -12, 12)

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, importance: np.ndarray, ridge: float = 1.0) -> Logistic:
        spread = x.std(axis=0)
        model = cls(x.mean(axis=0), np.where(spread > 1e-9, spread, 1.0), np.zeros(x.shape[1] + 1))
        a = model._columns(x)
        penalty = np.diag(np.r_[1e-3, np.full(x.shape[1], ridge)])
        for _ in range(25):
            p = _sigmoid(a @ model.weight)
            slope = a.T @ (importance * (p - y)) + penalty @ model.weight
            curve = (a * (importance * p * (1 - p))[:, None]).T @ a + penalty
            model.weight -= np.clip(np.linalg.solve(curve, slope), -4, 4)
        return model


@dataclass
class Views:
    """Both classifiers, and how their calibrated opinions combine."""

    text: Logistic | None
    metadata: Logistic | None
    both: Logistic | None
    share: float

    def score(self, text: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        """Columns: the combined score, the text view's and the metadata view's."""
        if self.both is None:
            return np.full((len(text), 3), self.share)
        logits = np.column_stack([self.text.logit(text), self.metadata.logit(metadata)])
        return np.column_stack([_sigmoid(self.both.logit(logits)), _sigmoid(logits)])


#: A view's classifier, and the regression that turns its logits into trusted chances.
Judges = list[tuple[Logistic, Logistic]]


def surest(x: np.ndarray, looks: int, judges: Judges, sure: float, most: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each view: the up to ``most`` rows it is surest are bad, and their chances, then the good ones.

    The first ``looks`` columns of ``x`` are the text view, the others the metadata view."""
    found = []
    for (model, trust), view in zip(judges, (x[:, :looks], x[:, looks:])):
        p = _sigmoid(trust.logit(model.logit(view)[:, None]))
        order = np.argsort(p, kind="stable")
        low, high = order[:most], order[::-1][:most]
        low, high = low[p[low] <= 1 - sure], high[p[high] >= sure]
        found.append((x[low], p[low], x[high], p[high]))
    return found


def co_train(
    text: np.ndarray,
    metadata: np.ndarray,
    label: np.ndarray,
    rounds: int = 4,
    sure: float = 0.95,
    most: int = 500,
    search: Callable[[Judges, float, int], list] | None = None,
) -> Views:
    """Train both views on labelled rows (0 or 1) and on rows without a label.

    The latter are those whose label is NaN, or whatever ``search`` finds; it takes and
    returns the same as ``surest``.  A fifth of the labelled rows is kept out for
    calibration.  In each round either view labels up to ``most`` more rows of each class
    that it is surest of, and after calibration at least ``sure``, for the other, in the
    proportion of the labelled classes; these count half.  A view that is never sure of one
    class so teaches nothing.  Then one more regression, on the rows kept out, puts both
    views on one scale.  With labels of one class only, that class's share is every score.
    """
    known, looks = np.flatnonzero(~np.isnan(label)), text.shape[1]
    if len(known) < 10 or len(set(label[known[::5]])) < 2 or len(set(np.delete(label[known], np.s_[::5]))) < 2:
        return Views(None, None, None, float(label[known].mean()) if len(known) else 1.0)
    if search is None:
        free = np.column_stack([text, metadata])[np.isnan(label)]
        search = lambda judges, sure, most: surest(free, looks, judges, sure, most)
    held, own = known[::5], np.delete(known, np.s_[::5])
    odds = label[own].mean() / (1 - label[own].mean())
    views = (text, metadata)
    given = [(x[:0], np.zeros(0)) for x in views]  # what the other view has labelled
    for k in range(rounds + 1):
        models = [
            Logistic.fit(np.r_[x[own], rows], np.r_[label[own], guess], np.r_[np.ones(len(own)), np.full(len(rows), 0.5)])
            for x, (rows, guess) in zip(views, given)
        ]
        if k == rounds:
            break
        trust = [Logistic.fit(m.logit(x[held])[:, None], label[held], np.ones(len(held)), ridge=0.1) for m, x in zip(models, views)]
        for v, (low, _, high, _) in enumerate(search(list(zip(models, trust)), sure, most * (k + 1))):
            low, high = low[: round(len(high) / odds)], high[: round(len(low) * odds)]
            taught = np.r_[low, high]
            given[1 - v] = (taught[:, looks:] if v == 0 else taught[:, :looks], np.r_[np.zeros(len(low)), np.ones(len(high))])
    logits = np.column_stack([m.logit(x[held]) for m, x in zip(models, views)])
    both = Logistic.fit(logits, label[held], np.ones(len(held)), ridge=0.1)
    return Views(models[0], models[1], both, float(label[known].mean()))


def _looks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        looks = pa.array([text_view(t).tobytes() for t in batch.column("text").to_pylist()], pa.binary())
        kept = ["doc_id", "source", "lang", "n_chars"]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), looks], names=[*kept, "look"])


def looks_of(docs: DataFrame) -> DataFrame:
    """What both views need of every document, stored: later steps don't read the texts again."""
    columns = docs.select("doc_id", "text", "source", "lang", F.col("n_chars").cast("long").alias("n_chars"))
    return stored(columns.mapInArrow(_looks, "doc_id long, source string, lang string, n_chars long, look binary"), "looks")


def _views(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    if "look" in batch.schema.names:
        text = np.frombuffer(b"".join(batch.column("look").to_pylist())).reshape(-1, LOOKS)
    else:
        text = np.array([text_view(t) for t in batch.column("text").to_pylist()]).reshape(-1, LOOKS)
    about = zip(*(batch.column(c).to_pylist() for c in ("source", "lang", "n_chars")))
    return text, np.array([metadata_view(*a) for a in about]).reshape(-1, FACTS)


def _surest_rows(judges: Judges, sure: float, most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for v, (low, p, high, q) in enumerate(surest(np.column_stack(_views(batch)), LOOKS, judges, sure, most)):
                good = np.r_[np.zeros(len(low), bool), np.ones(len(high), bool)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(good), v, np.int32)), pa.array(good), pa.array(np.r_[p, 1 - q]), pa.array([x.tobytes() for x in np.r_[low, high]], pa.binary())],
                    names=["view", "good", "doubt", "x"],
                )

    return run


def _search(free: DataFrame) -> Callable[[Judges, float, int], list]:
    """``surest`` over a table of any size; each task hands on only its own surest rows."""
    best = lambda *groups: F.row_number().over(Window.partitionBy("view", "good", *groups).orderBy("doubt", "x"))

    def search(judges: Judges, sure: float, most: int) -> list:
        rows = free.mapInArrow(_surest_rows(judges, sure, most), "view int, good boolean, doubt double, x binary")
        # The surest of each part first, so that the last choice is among a fixed number of rows.
        rows = rows.withColumn("part", F.pmod(F.xxhash64("x"), F.lit(PARTS)))
        rows = rows.withColumn("n", best("part")).where(F.col("n") <= most)
        found = rows.withColumn("n", best()).where(F.col("n") <= most).collect()
        found.sort(key=lambda r: r.n)
        pick = lambda v, good: [r for r in found if r.view == v and r.good == good]
        matrix = lambda rows: np.array([np.frombuffer(r.x) for r in rows]).reshape(-1, LOOKS + FACTS)
        chance = lambda rows, good: np.array([1 - r.doubt if good else r.doubt for r in rows])
        return [tuple(f for good in (False, True) for f in (matrix(pick(v, good)), chance(pick(v, good), good))) for v in (0, 1)]

    return search


def learn(looks: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> Views:
    """Co-train on about ``sample_docs`` labelled documents, at most, and on all without a label.

    ``looks`` is the result of ``looks_of``.  Documents that look the same count once.
    """
    labels = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    view = ["look", "source", "lang", "n_chars"]
    free = stored(looks.where("doc_id is not null").join(labels, "doc_id", "left_anti").select(view).distinct(), "unlabelled")
    known = looks.join(F.broadcast(bounded_sample(labels, "doc_id", sample_docs)), "doc_id").select(*view, "quality").distinct().toArrow()
    rows = [np.column_stack(_views(b)) for b in known.to_batches() if b.num_rows]
    x = np.concatenate(rows) if rows else np.zeros((0, LOOKS + FACTS))
    label = np.array([float(q > 0) for q in known.column("quality").to_pylist()])
    order = sorted(range(len(x)), key=lambda i: (crc32(x[i].tobytes()), x[i].tobytes(), label[i]))
    x, label = x[order], label[order]
    return co_train(x[:, :LOOKS], x[:, LOOKS:], label, search=_search(free))


def _score(views: Views, least: float | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            scores = views.score(*_views(batch))
            if least is not None:
                yield batch.filter(pa.array(scores[:, 0] >= least))
                continue
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, scores.T)], names=["doc_id", "score", "text_score", "metadata_score"])

    return run


def score_quality(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """``doc_id, score, text_score, metadata_score, kept`` for each row of ``docs``.

    ``docs`` has ``doc_id, text, source, lang, n_chars``; other columns are not read.
    ``labels(doc_id, quality)`` marks good documents with 1.  ``score`` is the
    probability of that mark from both views, ``kept`` whether it reaches ``least``.
    Nulls are values like any other in the metadata; null and empty texts look alike.
    Repeated rows are scored alike and teach once.
    Without labels of both kinds every document gets the share of good ones, 1 if there
    are no labels at all.
    """
    looks = looks_of(docs)
    found = looks.mapInArrow(_score(learn(looks, labels), None), "doc_id long, score double, text_score double, metadata_score double")
    return found.withColumn("kept", F.col("score") >= least)


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that ``score_quality`` keeps, with all their columns."""
    return docs.mapInArrow(_score(learn(looks_of(docs), labels), least), docs.schema)
