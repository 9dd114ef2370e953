"""Words of whole texts as 64-bit hashes, and hashes of runs of words.

Hashes depend on the bytes alone, so tasks on different executors agree.
"""

from __future__ import annotations

import numpy as np
import xxhash

MIX_A, MIX_B = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
SHIFT = np.uint64(32)

# ASCII bytes that are neither digits nor letters, turned into blanks.
LETTERS_AND_DIGITS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))


def utf8(text: str | None) -> bytes:
    """The text's bytes; null counts as empty."""
    return (text or "").encode("utf-8", "surrogatepass")


def split_words(text: str | None, lower: bool = False, alphanumeric: bool = False) -> list[bytes]:
    """Words as UTF-8: runs of anything but ASCII white space, or of letters, digits and non-ASCII.

    ``lower`` folds A-Z only, which leaves every other character as it is.
    """
    data = utf8(text)
    if lower:
        data = data.lower()
    if alphanumeric:
        data = data.translate(LETTERS_AND_DIGITS)
    return data.split()


def hash_words(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every input bit reaches every output bit."""
    x = (x ^ (x >> SHIFT)) * MIX_A
    x = (x ^ (x >> SHIFT)) * MIX_B
    return x ^ (x >> SHIFT)


def join_runs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The hash of two runs of words set one after the other."""
    return mix(left * MIX_B + right)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive words, built from runs of half the length."""
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    if length == 1:
        return words
    if length % 2:
        return join_runs(run_hashes(words, length - 1)[:count], words[length - 1 :])
    half = run_hashes(words, length // 2)
    return join_runs(half[:count], half[length // 2 :])
