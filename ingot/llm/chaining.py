"""From the seeds that two texts share to their aligned passages."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Container, Iterator, Sequence
from itertools import islice, pairwise, product
from typing import NamedTuple

# The hashes of a text's words from one position up to another, as far as there are any.
WordReader = Callable[[int, int], list[int]]

# How many words an alignment may reach beyond a seed. Most chains are a seed or two of some
# common line, and are not worth the wider view.
NEAR, FAR = 48, 192
# What a chain loses for every word that it skips in either text. A matched word gains 1.
_GAP_COST = 0.125
# More edits than this between two seeds end a passage.
_MAX_GAP_EDITS = 16
# The ends of a passage reach as far as more than this share of their words match.
_END_IDENTITY = 0.65
# An extension is given up once it has fallen this many edits behind its best score.
_X_DROP_EDITS = 3
# A task keeps so many results of each step of the alignment.
_CACHE_SIZE = 512


class Segment(NamedTuple):
    """Neighbouring seeds at one distance from each other in both texts."""

    start: int
    source_start: int
    length: int


class Passage(NamedTuple):
    """The words of a text, and those of its source that ``edits`` turn into them."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    @property
    def identity(self) -> float:
        return 1 - self.edits / (self.end - self.start)

    def moved(self, words: int, source_words: int) -> Passage:
        """The same passage, so many words further on in each text."""
        in_source = self.source_start + source_words, self.source_end + source_words
        return Passage(self.start + words, self.end + words, *in_source, self.edits)


class _MaxFenwickTree:
    """The greatest of the first so many values, in logarithmic time. Values only ever rise."""

    def __init__(self, size: int, least: tuple) -> None:
        self._tree = [least] * (size + 1)

    def raise_to(self, place: int, value: tuple) -> None:
        place += 1
        while place < len(self._tree):
            self._tree[place] = max(self._tree[place], value)
            place += place & -place

    def greatest(self, count: int) -> tuple:
        best = self._tree[0]
        while count:
            best = max(best, self._tree[count])
            count -= count & -count
        return best


def _memoize(function: Callable) -> Callable:
    """Keep some recent results. Unlike ``lru_cache``, this can be sent to a task by value."""
    known = {}

    def remembered(*arguments: object) -> object:
        if (result := known.get(arguments, known)) is known:
            if len(known) >= _CACHE_SIZE:
                known.clear()
            result = known[arguments] = function(*arguments)
        return result

    return remembered


def build_collinear_chains(
    segments: Sequence[Segment], overlap: int
) -> list[list[Segment]]:
    """Deal segments, sorted by start, into chains that advance in both texts, the best first.

    Two links of a chain may share ``overlap`` words. The cost of a gap is a sum of one term for
    each of its ends, so the best predecessor is a prefix maximum over the ends in the source.
    """
    if len(segments) == 1:
        return [list(segments)]
    ends = [
        (s.start + s.length - overlap, s.source_start + s.length - overlap)
        for s in segments
    ]
    source_ends = sorted({end for _, end in ends})
    waiting = sorted(range(len(ends)), key=ends.__getitem__, reverse=True)
    finished = _MaxFenwickTree(len(source_ends), (float("-inf"), -1))
    scores, before = [], []
    for start, source_start, length in segments:
        while waiting and ends[waiting[-1]][0] <= start:
            n = waiting.pop()
            credit = scores[n] + _GAP_COST * sum(ends[n])
            finished.raise_to(bisect_left(source_ends, ends[n][1]), (credit, n))
        credit, n = finished.greatest(bisect_right(source_ends, source_start))
        carried = credit - _GAP_COST * (start + source_start)
        scores.append(length + max(carried, 0))
        before.append(n if carried > 0 else -1)

    chains, used = [], {-1}
    for n in sorted(range(len(scores)), key=lambda n: -scores[n]):
        chain = []
        while n not in used:
            used.add(n)
            chain.append(segments[n])
            n = before[n]
        if chain:
            chains.append(chain[::-1])
    return chains


def get_extension_limit(chain: Sequence[Segment]) -> int:
    """How far beyond its segments a chain is aligned. It bridges gaps of twice that."""
    return FAR if sum(segment.length for segment in chain) >= NEAR else NEAR


def align_chain(
    chain: Sequence[Segment],
    ours: WordReader,
    theirs: WordReader,
    identity: float,
    least_words: int,
    barren: Container[Segment] = (),
) -> Iterator[Passage]:
    """The passages along a chain that have ``least_words`` and ``identity``.

    The ``barren`` segments are known to grow into none, unless they are bridged to another.
    """
    reach = get_extension_limit(chain)
    for core in _build_core_alignments(chain, ours, theirs, identity):
        length = core.end - core.start
        is_straight = core.source_end - core.source_start == length
        if is_straight and (core.start, core.source_start, length) in barren:
            continue
        if passage := _extend_alignment(
            core, ours, theirs, reach, identity, least_words
        ):
            yield passage


def _build_core_alignments(
    chain: Sequence[Segment], ours: WordReader, theirs: WordReader, identity: float
) -> Iterator[Passage]:
    """The segments of a chain, with their gaps bridged while ``identity`` holds."""
    passage, reach = None, get_extension_limit(chain)
    for start, source_start, length in chain:
        end = start + length
        source_end = source_start + length
        own, other = ours(start, end), theirs(source_start, source_end)
        edits = (
            0 if own == other else sum(a != b for a, b in zip(own, other, strict=True))
        )
        piece = Passage(start, end, source_start, source_end, edits)
        joined = passage and _bridge_gap(passage, piece, ours, theirs, 2 * reach)
        if joined and joined.identity >= identity:
            passage = joined
            continue
        if passage:
            yield passage
        passage = piece
    yield passage


def edit_distance(ours: Sequence[int], theirs: Sequence[int], most: int) -> int | None:
    """The number of edits that turn one list into the other, or None if over ``most``."""
    if abs(len(ours) - len(theirs)) > most:
        return None
    for edits, front in enumerate(islice(_wavefronts(ours, theirs), most + 1)):
        if front.get(len(theirs) - len(ours)) == len(ours):
            return edits
    return None


def _bridge_gap(
    first: Passage, second: Passage, ours: WordReader, theirs: WordReader, widest: int
) -> Passage | None:
    skipped = second.start - first.end
    source_skipped = second.source_start - first.source_end
    if (
        max(skipped, source_skipped) > widest
        or abs(skipped - source_skipped) > _MAX_GAP_EDITS
    ):
        return None
    shared = max(first.end - second.start, first.source_end - second.source_start, 0)
    gap = ours(first.end, second.start + shared)
    source_gap = theirs(first.source_end, second.source_start + shared)
    edits = _cached_edit_distance(tuple(gap), tuple(source_gap), _MAX_GAP_EDITS)
    if edits is None:
        return None
    edits += first.edits + second.edits
    return first._replace(end=second.end, source_end=second.source_end, edits=edits)


def _extend_alignment(
    core: Passage,
    ours: WordReader,
    theirs: WordReader,
    reach: int,
    identity: float,
    least_words: int,
) -> Passage | None:
    """The passage around a core. Its ends may be rougher than ``identity`` if the whole is not."""
    base = max(core.start - reach, 0)
    their_base = max(core.source_start - reach, 0)
    seen = tuple(ours(base, core.end + reach)), tuple(
        theirs(their_base, core.source_end + reach)
    )
    extend = (
        _cached_extend_in_window if core.end - core.start < FAR else _extend_in_window
    )
    passage = extend(core.moved(-base, -their_base), *seen, identity, least_words)
    return passage and passage.moved(base, their_base)


def _extend_in_window(
    core: Passage,
    seen: Sequence[int],
    theirs: Sequence[int],
    identity: float,
    least_words: int,
) -> Passage | None:
    start, end, their_start, their_end, edits = core
    before = seen[:start][::-1], theirs[:their_start][::-1]
    after = seen[end:], theirs[their_end:]
    of_ends = min(_END_IDENTITY, identity)

    def grown(back: tuple[int, int, int], on: tuple[int, int, int]) -> Passage:
        in_source = their_start - back[1], their_end + on[1]
        return Passage(
            start - back[0], end + on[0], *in_source, back[2] + edits + on[2]
        )

    def counts(passage: Passage) -> bool:
        return (
            passage.end - passage.start >= least_words and passage.identity >= identity
        )

    passage = grown(
        _find_best_extension(*before, of_ends), _find_best_extension(*after, of_ends)
    )
    if counts(passage):
        return passage
    # An edit breaks two pairs of neighbours at most, so the shared pairs bound a passage's length.
    their_pairs = set(pairwise(theirs))
    shared = sum(map(their_pairs.__contains__, pairwise(seen)))
    longest = min(round((shared + 1) / max(2 * identity - 1, 1e-9)), len(seen))
    if longest < least_words:
        return None
    # The ends that are best by themselves are too short or too rough, so all are tried together.
    most = max(round(longest * (1 - identity)) - edits, 0)
    ends = product(_find_extensions(*before, most), _find_extensions(*after, most))
    lacking = least_words - (end - start)
    passages = filter(
        counts, (grown(back, on) for back, on in ends if back[0] + on[0] >= lacking)
    )
    return max(
        passages,
        key=lambda p: (p.end - p.start) * (1 - of_ends) - p.edits,
        default=None,
    )


# A repetitive text has a core at every word, and the same words around most of them.
_cached_extend_in_window = _memoize(_extend_in_window)
_cached_edit_distance = _memoize(edit_distance)


@_memoize
def _find_extensions(
    ours: Sequence[int], theirs: Sequence[int], most: int
) -> list[tuple[int, int, int]]:
    """Up to ``most`` edits: the longest prefixes that end in a match, and their edits."""
    found, farthest = {0: (0, 0, 0)}, 0
    # The last word that can match at all ends the search.
    last = len(ours)
    while last and ours[last - 1] not in theirs[max(last - 1 - most, 0) : last + most]:
        last -= 1
    for edits, front in enumerate(islice(_wavefronts(ours[:last], theirs), most + 1)):
        for shift, reached in front.items():
            if reached > farthest:
                for at in range(reached, max(farthest, -shift), -1):
                    if ours[at - 1] == theirs[at + shift - 1]:
                        found[edits], farthest = (at, at + shift, edits), at
                        break
        if farthest == last:
            break
    return list(found.values())


def _find_best_extension(
    ours: Sequence[int], theirs: Sequence[int], identity: float
) -> tuple[int, int, int]:
    """The words of both lists, and the edits, of the prefixes that exceed ``identity`` most."""
    best, best_score = (0, 0, 0), -1.0
    for edits, front in enumerate(_wavefronts(ours, theirs)):
        shift = max(front, key=front.__getitem__)
        score = front[shift] * (1 - identity) - edits
        if score > best_score:
            best = (front[shift], front[shift] + shift, edits)
            best_score = score
        if score < best_score - _X_DROP_EDITS or front[shift] == len(ours):
            break
        if (
            not edits
            and identity >= _END_IDENTITY
            and _should_skip_extension(ours, theirs, front[0])
        ):
            break
    return best


def _should_skip_extension(
    ours: Sequence[int], theirs: Sequence[int], start: int
) -> bool:
    """An edit pays only if two words in a row match after it, before the extension is given up."""
    ahead = slice(start, start + 8 * _X_DROP_EDITS)
    return set(pairwise(ours[ahead])).isdisjoint(pairwise(theirs[ahead]))


def _wavefronts(ours: Sequence[int], theirs: Sequence[int]) -> Iterator[dict[int, int]]:
    """For 0, 1, 2, ... edits: per shift of ``theirs``, how far into ``ours`` they reach."""
    size, their_size = len(ours), len(theirs)
    front, edits = {0: -1}, 0
    while True:
        reached, front = front.get, {}
        lowest = max(-edits, -size)
        left = reached(lowest - 1, -2)
        here = reached(lowest, -2)
        # Calls of min and max would take most of this loop's time.
        for shift in range(lowest, min(edits, their_size) + 1):
            right = reached(shift + 1, -2)
            limit = size if size + shift < their_size else their_size - shift
            at = (here if here > right else right) + 1
            if left > at:
                at = left
            while at < limit and ours[at] == theirs[at + shift]:
                at += 1
            front[shift] = at if at < limit else limit
            left, here = here, right
        yield front
        edits += 1
