"""Block-Max MaxScore: top-k retrieval that avoids scoring or decompressing most postings.

Implements MaxScore (Turtle and Flood, 1995) with the block maxima of Chakrabarti et al. (2011).
Documents are processed in windows rather than one at a time, so each step is vectorized.
"""

import heapq

import numpy as np

from stockwright.llm.postings import Shard

# Size of the first window, in documents. Later windows grow to a multiple of the number of
# documents searched so far, since the threshold rises more slowly as the search proceeds.
_FIRST_WINDOW = 128
_WINDOW_GROWTH = 8

# Candidates are pruned again after half of the non-essential lists, or after this many if fewer.
_MAX_LISTS_PER_STEP = 16


class TopKRanking:
    """A min-heap of one query's top-k documents across all shards searched so far.

    A document's score is the sum, over the query terms, of term weight times impact.
    """

    def __init__(self, size: int) -> None:
        self._size, self._searched = size, 0
        # Ties go to the smaller id, with null ids last.
        self._heap: list[tuple[int, bool, int]] = []

    @property
    def threshold(self) -> int:
        """The minimum score needed to enter the top k. Inclusive, since ties are broken by id."""
        return self._heap[0][0] if len(self._heap) == self._size else 1

    def best(self) -> list[tuple[int | None, int]]:
        """Return (id, score) pairs in descending score order."""
        ranked = sorted(self._heap, reverse=True)
        return [
            (-negated_id if has_id else None, score)
            for score, has_id, negated_id in ranked
        ]

    def search(self, shard: Shard, list_ids: np.ndarray, weights: np.ndarray) -> None:
        """Update the top k from a shard, given the query's posting lists and term weights."""
        upper_bounds = weights * shard.list_maxima[list_ids]
        order = np.argsort(-upper_bounds)
        list_ids = list_ids[order]
        weights = weights[order]
        cumulative_bounds = np.sort(upper_bounds).cumsum()
        remaining = range(len(shard.doc_ids))
        # A document found only in lists whose bounds sum to less than the threshold cannot qualify.
        while remaining and (
            n_essential := np.count_nonzero(cumulative_bounds >= self.threshold)
        ):
            window = remaining[: max(_FIRST_WINDOW, _WINDOW_GROWTH * self._searched)]
            candidates = _find_candidates(
                shard, list_ids[:n_essential], weights[:n_essential], window
            )
            non_essential = list_ids[n_essential:], weights[n_essential:]
            self._offer(
                shard,
                *_score_non_essential_lists(
                    shard, *non_essential, *candidates, self.threshold
                ),
            )
            remaining, self._searched = remaining[len(window) :], self._searched + len(
                window
            )

    def _offer(self, shard: Shard, documents: np.ndarray, scores: np.ndarray) -> None:
        top_indices = np.argsort(-scores, kind="stable")[: self._size]
        for document, score in zip(
            documents[top_indices].tolist(), scores[top_indices].tolist()
        ):
            doc_id = shard.doc_ids[document].as_py()
            push = (
                heapq.heappushpop if len(self._heap) == self._size else heapq.heappush
            )
            push(self._heap, (score, doc_id is not None, -(doc_id or 0)))


def _find_candidates(
    shard: Shard, list_ids: np.ndarray, weights: np.ndarray, window: range
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window's documents that appear in an essential list, and their partial scores."""
    blocks, n_blocks = shard.blocks_within(list_ids, window)
    block_indices, documents, impacts = shard.postings(blocks)
    scores = np.zeros(len(shard.doc_ids), np.int64)
    np.add.at(scores, documents, weights.repeat(n_blocks)[block_indices] * impacts)
    documents = window.start + np.flatnonzero(scores[window.start : window.stop])
    return documents, scores[documents]


def _score_non_essential_lists(
    shard: Shard,
    list_ids: np.ndarray,
    weights: np.ndarray,
    documents: np.ndarray,
    scores: np.ndarray,
    threshold: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Add the non-essential lists and return the candidates and scores that reach the threshold.

    Each candidate starts with an upper bound from its block maximum in every list. Blocks are
    decompressed only for candidates still at or above the threshold, replacing each bound with the
    exact impact.
    """
    if len(list_ids) and len(documents):
        scores = scores + shard.ceilings(list_ids, weights, documents)
    step = min(len(list_ids) // 2 + 1, _MAX_LISTS_PER_STEP)
    for start in range(0, len(list_ids), step):
        documents = documents[scores >= threshold]
        scores = scores[scores >= threshold]
        if not len(documents):
            break
        batch_list_ids = list_ids[start : start + step]
        batch_weights = weights[start : start + step]
        blocks = shard.blocks_at(batch_list_ids, documents)
        is_new_block = blocks >= 0
        is_new_block[:, 1:] &= blocks[:, 1:] != blocks[:, :-1]
        block_indices, posting_docs, impacts = shard.postings(blocks[is_new_block])
        exact_scores = np.zeros(len(shard.doc_ids), np.int64)
        np.add.at(
            exact_scores,
            posting_docs,
            batch_weights[is_new_block.nonzero()[0]][block_indices] * impacts,
        )
        scores = (
            scores
            + exact_scores[documents]
            - batch_weights @ shard.block_maxima[blocks]
        )
    return documents[scores >= threshold], scores[scores >= threshold]
