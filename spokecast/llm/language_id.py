"""Language identification by cross-parsing (Ziv and Merhav 1993).

Each language is modelled by a suffix automaton built from a bounded sample of labelled text. A
document is greedily split into the longest phrases that occur in that sample. The phrase count
times the logarithm of the sample length estimates the document's encoding cost in bits, and the
language with the lowest cost is predicted.

Text is normalised to lowercase UTF-8, with each run of ASCII digits, punctuation and whitespace
collapsed to one space. Phrases also end every ``LANE_BYTES`` bytes. This penalises all languages
equally and allows the automaton traversal to be vectorised over all fixed-size chunks (lanes) of a
batch.
"""

import functools
import itertools
import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    greatest,
    lit,
    percentile_approx,
    pmod,
    shiftrightunsigned,
    sqrt,
    substring,
    xxhash64,
)

from spokecast.llm.batches import (
    split_batches,
    sizes_to_offsets,
    count_per_segment,
    flatten_bytes,
    translate,
)
from spokecast.llm.corpus import map_texts, deduplicate_by_id, exclude_docs
from spokecast.operators.skew import join_lookup_table
from spokecast.sources.tables import materialize

UNDETERMINED = "und"
LETTER = r"\p{L}"
SAMPLE_ROWS = 1_000
SAMPLE_BYTES = 64 * 2**10
LANE_BYTES = 256
MAX_MODEL_BYTES = 512 * 2**20

# A text is an outlier if its bits per byte exceed this multiple of its language's baseline. Short
# texts have higher variance, so SHORT_ALLOWANCE / sqrt(length) is added to the multiplier.
FOREIGN_COST = 1.5
SHORT_ALLOWANCE = 10

SPACE, PADDING = ord(" "), 0
LETTERS_ONLY = bytes(b if b > 127 or chr(b).isalpha() else SPACE for b in range(256))


@dataclass(frozen=True)
class LanguageModel:
    """A materialized table ``(lang, sample_bytes, edges, sample)``, one automaton per language."""

    automata: DataFrame

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        sample_rows: int = SAMPLE_ROWS,
        sample_bytes: int = SAMPLE_BYTES,
    ) -> "LanguageModel":
        """Fit the model on ``(text, lang)``, skipping rows with no label or no letters.

        About ``sample_rows`` distinct texts per language are sampled by hash, so duplicates count
        once. Chunks are taken from them round-robin up to ``sample_bytes``, so longer texts are
        first trimmed to an excerpt of that length.
        """
        df = labelled.select(col("lang").cast("string"), col("text").cast("string"))
        df = df.filter(col("lang").isNotNull() & col("text").rlike(LETTER))
        df = df.withColumn("draw", shiftrightunsigned(xxhash64("text"), 11) / 2**53)
        rate = greatest(sample_rows / approx_count_distinct("draw"), F.min("draw"))
        rates = materialize(
            df.groupBy("lang").agg(rate.alias("rate")), "sampling-rates"
        )
        max_offset = greatest(F.length("text") - sample_bytes, lit(0))
        excerpt = substring(
            "text", pmod(F.hash("draw"), max_offset + 1) + 1, sample_bytes
        )
        sample = join_lookup_table(df, rates, ["lang"]).filter("draw <= rate")
        sample = sample.select("lang", "draw", excerpt.alias("text")).distinct()
        automata = sample.groupBy("lang").applyInArrow(
            lambda texts: _fit_language(texts, sample_bytes),
            "lang string, sample_bytes long, edges binary, sample binary",
        )
        return cls(materialize(automata, "automata"))

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, lang_pred, score, bits_per_byte)`` for every row, including duplicates.

        ``score`` is the softmax probability of the predicted language, where each extra phrase
        makes a language e times less likely. Ties are broken by language name. Null text and text
        with no letters get ``und`` with score 0, as does all text if the model is empty. Texts are
        not truncated, other columns are ignored, and empty input yields empty output.
        """
        return self._parse(docs).drop("n_bytes")

    def drop_unidentified(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Keep documents with a language score of at least ``min_score``, preserving all columns.

        Even gibberish gets a prediction, so a text is also dropped if its encoding cost is far
        above the predicted language's baseline. An empty model rejects only texts with no letters.
        Rows with a null id are dropped, and the rest are deduplicated by id.
        """
        docs = deduplicate_by_id(docs).filter(col("text").rlike(LETTER))
        if self.automata.isEmpty():
            return docs
        predictions = materialize(self._parse(docs), "languages")
        costs = join_lookup_table(
            predictions,
            materialize(self._usual_costs(predictions), "usual-costs"),
            ["lang_pred"],
        )
        max_cost = col("usual") * (FOREIGN_COST + SHORT_ALLOWANCE / sqrt("n_bytes"))
        rejected = costs.filter(
            (col("score") < min_score) | (col("bits_per_byte") > max_cost)
        )
        return exclude_docs(
            docs, materialize(rejected.select("doc_id"), "unidentified")
        )

    def _usual_costs(self, predictions: DataFrame) -> DataFrame:
        """Return baseline costs ``(lang_pred, usual)``: the median bits per byte of each language.

        A small corpus is mostly contained in its training sample and has a near-zero cost, so the
        cost of held-out text is used as a lower bound.
        """
        medians = predictions.groupBy("lang_pred").agg(
            percentile_approx("bits_per_byte", 0.5)
        )
        samples = self.automata.select("lang", "sample").groupBy("lang")
        held_out_costs = samples.applyInArrow(
            _held_out_cost, "lang_pred string, usual double"
        )
        return (
            held_out_costs.union(medians)
            .groupBy("lang_pred")
            .agg(F.max("usual").alias("usual"))
        )

    def _parse(self, docs: DataFrame) -> DataFrame:
        size = self.automata.agg(F.sum(F.length("edges"))).first()[0] or 0
        if size > MAX_MODEL_BYTES:
            raise ValueError(
                f"the automata take {size} bytes; fit with fewer sample_bytes"
            )
        rows = sorted(tuple(row) for row in self.automata.drop("sample").collect())
        broadcast_automata = docs.sparkSession.sparkContext.broadcast(rows)

        def classify_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                yield _classify_batch(batch, broadcast_automata.value)

        texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
        schema = "doc_id long, lang_pred string, score double, bits_per_byte double, n_bytes long"
        return map_texts(texts, classify_batches, schema)


def suffix_automaton(text: bytes) -> np.ndarray:
    """Build the edges ``(source, byte, target)`` that match every substring from state 0."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0

    def add_state(initial_transitions: dict, suffix_link: int, length: int) -> int:
        transitions.append(dict(initial_transitions))
        suffix_links.append(suffix_link)
        lengths.append(length)
        return len(transitions) - 1

    for byte in text:
        state, last = last, add_state({}, 0, lengths[last] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][byte]
        if lengths[target] > lengths[state] + 1:
            clone = add_state(
                transitions[target], suffix_links[target], lengths[state] + 1
            )
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state].get(byte) == target:
                transitions[state][byte] = clone
                state = suffix_links[state]
    edges = [
        (state, *edge)
        for state, outgoing in enumerate(transitions)
        for edge in outgoing.items()
    ]
    return np.array(edges, np.int32).reshape(-1, 3)


def count_phrases(edges: np.ndarray, lanes: np.ndarray) -> np.ndarray:
    """Count phrases in the greedy parse of each byte column. An unknown byte counts as a phrase."""
    source, byte, target = edges.T
    alphabet = np.flatnonzero(np.bincount(byte, minlength=256))
    symbols = np.ones(256, np.uint8)
    symbols[PADDING], symbols[alphabet] = 0, np.arange(len(alphabet)) + 2
    width = len(alphabet) + 2

    # The first rows are phrase-start states, one per symbol. Missing transitions fall back to
    # them, which keeps the traversal branchless. Entries are row offsets.
    table = np.tile(
        np.arange(width, dtype=np.int32) * width, (width + target.max() + 1, 1)
    )
    table[width + source, symbols[byte]] = (width + target) * width
    table[symbols[byte[source == 0]]] = table[width + target[source == 0]]

    state = np.zeros(lanes.shape[1], np.int32)
    phrase_counts = np.zeros(lanes.shape[1], np.int64)
    for step_symbols in translate(lanes, symbols.tobytes()):
        state = table.take(state + step_symbols)
        phrase_counts += (state < width * width) & (state > 0)
    return phrase_counts


def _normalise_texts(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    data = translate(data, LETTERS_ONLY)
    is_extra_space = (data == SPACE) & (np.roll(data, 1) == SPACE)
    is_extra_space[offsets[offsets < len(data)]] = False
    normalised, offsets = data[~is_extra_space].tobytes(), sizes_to_offsets(
        np.diff(offsets) - count_per_segment(is_extra_space, offsets)
    )
    return [
        normalised[start:end] for start, end in itertools.pairwise(offsets.tolist())
    ]


def _fit_language(rows: pa.Table, sample_bytes: int) -> pa.Table:
    def get_shuffled_chunks(text: bytes) -> list[bytes]:
        starts = range(0, len(text), LANE_BYTES)
        return sorted(
            (text[start : start + LANE_BYTES] for start in starts), key=zlib.crc32
        )

    texts = _normalise_texts(rows.sort_by("draw")["text"])
    rounds = itertools.zip_longest(*map(get_shuffled_chunks, texts))
    unique_chunks = dict.fromkeys(filter(None, itertools.chain.from_iterable(rounds)))
    sample = b"".join(unique_chunks)[:sample_bytes]
    edges = suffix_automaton(sample).tobytes()
    model_columns = {
        "sample_bytes": [len(sample)],
        "edges": [edges],
        "sample": [sample],
    }
    return pa.table({"lang": rows["lang"][:1], **model_columns})


def _held_out_cost(rows: pa.Table) -> pa.Table:
    """Compute bits per byte for the second half of a language sample, parsed against the first."""
    sample = rows["sample"][0].as_py()
    train = sample[: (len(sample) + 1) // 2]
    held_out = sample[len(sample) // 2 :]
    n_phrases = _count_phrases_by_language(
        [held_out], (suffix_automaton(train).tobytes(),)
    ).item()
    cost = n_phrases * math.log2(max(len(sample), 2)) / len(held_out)
    return pa.table({"lang_pred": rows["lang"], "usual": [cost]})


def _classify_batch(docs: pa.RecordBatch, automata: list[tuple]) -> pa.RecordBatch:
    is_classifiable = pc.match_substring_regex(docs["text"], LETTER).fill_null(False)
    is_classifiable = is_classifiable.to_numpy(zero_copy_only=False) & bool(automata)
    language = np.full(len(is_classifiable), UNDETERMINED, object)
    score = np.zeros(len(is_classifiable))
    entropy = np.zeros(len(is_classifiable))
    lengths = np.zeros(len(is_classifiable), np.int64)
    if is_classifiable.any():
        labels, sample_sizes, edges = zip(*automata)
        texts = _normalise_texts(docs["text"].filter(is_classifiable))
        bits_per_phrase = np.log2(np.maximum(sample_sizes, 2))
        bits = _count_phrases_by_language(texts, edges) * bits_per_phrase[:, None]
        extra_phrases = (bits - bits.min(axis=0)) / bits_per_phrase.mean()
        language[is_classifiable] = np.array(labels, object)[bits.argmin(axis=0)]
        score[is_classifiable] = 1 / np.exp(-extra_phrases).sum(axis=0)
        lengths[is_classifiable] = [len(text) for text in texts]
        entropy[is_classifiable] = bits.min(axis=0) / lengths[is_classifiable]
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "lang_pred": pa.array(language, pa.string()),
            "score": score,
            "bits_per_byte": pa.array(entropy, mask=~is_classifiable),
            "n_bytes": pa.array(lengths, mask=~is_classifiable),
        }
    )


def _count_phrases_by_language(
    texts: list[bytes], automata: tuple[bytes, ...]
) -> np.ndarray:
    lane_counts = [math.ceil(len(text) / LANE_BYTES) for text in texts]
    padded = b"".join(
        t.ljust(n * LANE_BYTES, bytes([PADDING])) for t, n in zip(texts, lane_counts)
    )
    lanes = np.frombuffer(padded, np.uint8).reshape(-1, LANE_BYTES).T.copy()
    count = functools.partial(count_phrases, lanes=lanes)
    phrase_counts = [
        count(np.frombuffer(edges, np.int32).reshape(-1, 3)) for edges in automata
    ]
    return np.add.reduceat(phrase_counts, sizes_to_offsets(lane_counts)[:-1], axis=1)
