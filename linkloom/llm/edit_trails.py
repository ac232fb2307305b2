"""Minimum-cost paths through a small state machine, with lexicographic tie-breaking.

Copying or comparing whole sequences at every step would take quadratic time. A trail is instead a
node that points to its prefix, so an extension shares all earlier letters. Each node stores a
rolling hash and its ancestors 1, 2, 4, ... letters back (binary lifting), and ties are broken by a
binary search for the longest common prefix.
"""

from collections.abc import Callable, Iterable
from operator import is_not

# A Mersenne prime, and an arbitrary base below it.
HASH_MODULUS = 2**61 - 1
HASH_BASE = 1_000_003


class Trail:
    """An immutable sequence of small integers, called letters. `Trail()` is the empty sequence."""

    __slots__ = ("_ancestors", "hash", "length", "letter")

    def __init__(self, prefix: "Trail | None" = None, letter: int = 0):
        self.letter, self.length, self.hash = letter, 0, 0
        self._ancestors: list[Trail] = []
        if prefix is not None:
            self.length = prefix.length + 1
            self.hash = (prefix.hash * HASH_BASE + letter + 1) % HASH_MODULUS
            self._ancestors.append(prefix)
            for level in range(self.length.bit_length() - 1):
                self._ancestors.append(self._ancestors[level]._ancestors[level])

    def letters(self) -> list[int]:
        """Return the full sequence as a list."""
        letters, node = [], self
        while node.length:
            letters.append(node.letter)
            node = node._ancestors[0]
        return letters[::-1]

    def precedes(self, other: "Trail") -> bool:
        """Return whether this trail is lexicographically less than another with the same root.

        Equal prefixes must be the same node, which holds if no node is extended twice with the same
        letter. This makes a hash match cheap to verify.
        """
        min_length = min(self.length, other.length)
        node = self._prefix(min_length)
        other_node = other._prefix(min_length)
        if node is other_node:
            return self.length < other.length
        node, other_node = node._shortest_differing(
            other_node, lambda a, b: a.hash != b.hash
        )
        if node._ancestors[0] is not other_node._ancestors[0]:
            # A hash collision stopped the search too early, so continue by node identity.
            node, other_node = node._shortest_differing(other_node, is_not)
        return node.letter < other_node.letter

    def _prefix(self, length: int) -> "Trail":
        node = self
        while node.length > length:
            node = node._ancestors[(node.length - length).bit_length() - 1]
        return node

    def _shortest_differing(
        self, other: "Trail", differ: Callable
    ) -> tuple["Trail", "Trail"]:
        node = self
        for level in reversed(range(len(node._ancestors))):
            if node.length > 1 << level and differ(
                node._ancestors[level], other._ancestors[level]
            ):
                node = node._ancestors[level]
                other = other._ancestors[level]
        return node, other


class Way:
    """A path, represented by a trail and its cost. Paths are ordered by cost, then by trail."""

    __slots__ = ("cost", "trail")

    def __init__(self, cost: int, trail: Trail):
        self.cost, self.trail = cost, trail

    def __lt__(self, other: "Way") -> bool:
        if self.cost != other.cost:
            return self.cost < other.cost
        return self.trail.precedes(other.trail)


def advance(
    paths: dict[int, Way],
    moves: Iterable[tuple[int, int, int, int]],
    optional: bool = False,
) -> dict[int, Way]:
    """Return the best path to each state after applying one transition from `moves`.

    Transitions are (state, next state, cost, letter) tuples, and those from the same state must
    have distinct letters. If `optional`, they may be skipped or chained in the order given.
    """
    best_paths = dict(paths) if optional else {}
    source_paths = best_paths if optional else paths
    for state, next_state, cost, letter in moves:
        if (path := source_paths.get(state)) is None:
            continue
        best = best_paths.get(next_state)
        total_cost = path.cost + cost
        if best is None or total_cost <= best.cost:
            candidate = Way(total_cost, Trail(path.trail, letter))
            if best is None or candidate < best:
                best_paths[next_state] = candidate
    return best_paths
