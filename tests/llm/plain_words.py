"""Words as the corpus operators see them, cut by a regular expression."""

from __future__ import annotations

import re


def words_of(text: str | None) -> list[str]:
    low = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
