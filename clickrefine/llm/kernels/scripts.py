"""Word segmentation into runs of letters from the same Unicode script."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickrefine.llm.kernels.text import CharacterClasses, Spans, Texts

# Unicode blocks of the most common scripts. All other letters share one fallback script.
SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x036F),
        (0x1E00, 0x1EFF),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
# Script ids start at 1 because 0 is reserved for non-letters.
SCRIPT_COUNT = len(SCRIPT_RANGES) + 2


def _classify_script(character: str) -> int:
    category = unicodedata.category(character)[0]
    if category in "LM":
        for script_id, blocks in enumerate(SCRIPT_RANGES.values(), 1):
            if any(first <= ord(character) <= last for first, last in blocks):
                return script_id
    return SCRIPT_COUNT - 1 if category == "L" else 0


_SCRIPTS = CharacterClasses(_classify_script)


class LetterWords:
    """Single-script words. Word i has span `spans[i]`, script `scripts[i]` and lowercase form `distinct[codes[i]]`."""

    def __init__(self, texts: Texts):
        script_ids = _SCRIPTS.of_bytes(texts.data)
        self.spans: Spans = texts.runs(script_ids)
        self.scripts: np.ndarray = script_ids[self.spans.starts]
        original_case = self.spans.strings().dictionary_encode()
        lowercased = pc.utf8_lower(original_case.dictionary).dictionary_encode()
        self.distinct: pa.StringArray = lowercased.dictionary
        self.codes: np.ndarray = lowercased.indices.take(
            original_case.indices
        ).to_numpy()
