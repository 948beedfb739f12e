"""Remove long repeated byte strings using prefix doubling over a sparse suffix array.

A suffix array over every byte would shuffle about thirty times the corpus size on every pass.
Instead, suffixes start only at content-defined boundaries (winnowing), so identical passages are
split the same way wherever they occur.

1. `phrases`: the text between two boundaries determines a suffix's initial rank.
2. `doubling`: Spark sorts pairs of ranks 1, 2, 4, ... phrases apart and re-ranks them. A suffix is
   resolved once its prefix is unique, or is repeated and exceeds the length threshold for removal.
3. `edges`: repeats start and end between boundaries. Windows at their edges, and in repeats too
   short for step 2, are compared individually, which makes the result byte-exact.

Strings are compared by 64-bit hash; windows use two hashes.
"""

from quayside.llm.repeated_spans.removal import find_repeats, remove_repeats

__all__ = ["find_repeats", "remove_repeats"]
