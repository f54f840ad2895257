"""A memory-mapped minimal acyclic transducer from words to token ids (Mihov and Maurel, 2001).

Each arc consumes one byte and emits ids as soon as they are unambiguous, so words share both prefixes and suffixes.
Every word ends with a space and contains no other spaces, so there is a single final state, state 0.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import groupby, takewhile

import numpy as np
import pyarrow as pa

from duskline.llm import ragged

Ids = tuple[int, ...]


def compile_transducer(lexicon: Mapping[bytes, Ids]) -> bytes:
    """Build and serialize the minimal transducer that maps each word to its ids and rejects all other input."""
    states: dict[tuple[tuple[int, Ids, int], ...], int] = {(): 0}

    def build_state(
        entries: list[tuple[bytes, Ids]], depth: int, n_emitted: int
    ) -> int:
        if len(entries[0][0]) == depth:
            return 0
        arcs = []
        for label, group in groupby(entries, lambda entry: entry[0][depth]):
            arc_entries = list(group)
            prefix = (
                arc_entries[0][1]
                if len(arc_entries) == 1
                else _common_prefix([ids for _, ids in arc_entries])
            )
            arcs.append(
                (
                    label,
                    prefix[n_emitted:],
                    build_state(arc_entries, depth + 1, len(prefix)),
                )
            )
        return states.setdefault(tuple(arcs), len(states))

    if lexicon:
        build_state(sorted(lexicon.items()), 0, 0)
    arcs = [
        (256 * state + label, ids, target)
        for state, out_arcs in enumerate(states)
        for label, ids, target in out_arcs
    ]
    labels = np.array([label for label, _, _ in arcs], np.uint64)
    label_bits = np.zeros(4 * len(states), np.uint64)
    np.bitwise_or.at(label_bits, labels >> 6, np.uint64(1) << (labels & 63))
    tables = {
        "label_bits": label_bits,
        "first_arcs": ragged.counts_to_offsets(np.bitwise_count(label_bits)).astype(
            np.int32
        ),
        "targets": np.array([target for _, _, target in arcs], np.int32),
        "output_offsets": ragged.counts_to_offsets(
            np.array([len(ids) for _, ids, _ in arcs], np.int32)
        ).astype(np.int32),
        "outputs": np.array(
            [token_id for _, ids, _ in arcs for token_id in ids], np.int32
        ),
    }
    batch = pa.record_batch(
        {
            name: ragged.to_lists(table, [0, len(table)])
            for name, table in tables.items()
        }
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, batch.schema) as writer:
        writer.write(batch)
    return sink.getvalue().to_pybytes()


class Transducer:
    """A compiled transducer. Its tables are memory-mapped, so all workers on a machine share one copy.

    Each state has a 256-bit bitmap of its input labels. An arc is looked up by the popcount of the preceding bits.
    """

    def __init__(self, path: str):
        batch = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        tables = (
            column.values.to_numpy(zero_copy_only=True) for column in batch.columns
        )
        (
            self._label_bits,
            self._first_arcs,
            self._targets,
            self._output_offsets,
            self._outputs,
        ) = tables
        self.n_states = len(self._label_bits) // 4

    def translate(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the accepted words and their token ids. Transitions are vectorized across all words."""
        data, offsets = ragged.from_binary(words)
        traversed_arcs = np.full(len(data), -1, np.int32)
        positions = offsets[:-1]
        states = np.full(len(words), self.n_states - 1)
        while len(positions):
            labels = data[positions]
            slots = 4 * states + (labels >> 6)
            prefix_bits = self._label_bits[slots] << (63 - (labels & 63))
            has_arc = prefix_bits.view(np.int64) < 0
            positions = positions[has_arc]
            arcs = (self._first_arcs[slots] + np.bitwise_count(prefix_bits) - 1)[
                has_arc
            ]
            traversed_arcs[positions], states = arcs, self._targets[arcs]
            positions = positions[states > 0] + 1
            states = states[states > 0]

        accepted = traversed_arcs[offsets[1:] - 1] >= 0
        arcs = traversed_arcs[np.repeat(accepted, np.diff(offsets))]
        starts = self._output_offsets[arcs]
        counts = self._output_offsets[arcs + 1] - self._output_offsets[arcs]
        word_offsets = ragged.counts_to_offsets(counts)[
            ragged.counts_to_offsets(np.diff(offsets)[accepted])
        ]
        return accepted, ragged.to_lists(
            self._outputs[ragged.concat_ranges(starts, counts)], word_offsets
        )


def _common_prefix(sequences: list[Ids]) -> Ids:
    pairs = zip(min(sequences), max(sequences), strict=False)
    return tuple(
        first for first, _ in takewhile(lambda pair: pair[0] == pair[1], pairs)
    )
