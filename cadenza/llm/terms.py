"""Search terms of texts: runs of digits, letters and all characters beyond ASCII, with A to Z lower-cased."""

from __future__ import annotations

#: For each byte of a UTF-8 text, the byte of its term, or a space between terms.
_FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order, with repeats; none for null."""
    return (text or b"").translate(_FOLDED).split()
