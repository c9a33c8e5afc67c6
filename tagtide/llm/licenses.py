"""Detect license notices using templates, each compiled into a word-level nondeterministic finite automaton (NFA).

Texts and templates are tokenised into words: runs of digits, letters and non-ASCII characters, with ASCII letters
lowercased. Punctuation, whitespace and comment markers are therefore ignored, but every mandatory word must match. The
template syntax follows that of the SPDX license list:

* ``<<beginOptional>> ... <<endOptional>>`` either matches in full or is skipped. Optional regions can be nested.
* ``<<var;name="holder";match="regex";words="1-8">>`` matches the given number of words, each of which must match the
  regex. If the region is named, its words are captured. All attributes are optional.
"""

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column

from tagtide.llm.arrays import chunked_udf, utf8
from tagtide.llm.license_templates import BASE_PHRASES, NOTICE_TEMPLATES

_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
_NORMALISATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()
_TAG_PATTERN = re.compile(r'<<(\w+)((?:;\w+="[^"]*")*)>>')
_DEFAULT_REGION = {"name": "", "match": ".+", "words": "0-20"}

_MATCH_TYPE = pa.struct(
    [
        ("template", pa.int32()),
        ("label", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("score", pa.float64()),
        ("fields", pa.map_(pa.string(), pa.string())),
    ]
)
_SCAN_RESULT_TYPE = pa.struct(
    [("n_words", pa.int64()), ("matches", pa.list_(_MATCH_TYPE))]
)


def scan_licenses(
    text: Column | str,
    templates: Sequence[tuple[str, str]] = (*BASE_PHRASES, *NOTICE_TEMPLATES),
) -> Column:
    """Scan a text for the given ``(label, template)`` pairs and return its ``n_words`` and ``matches``.

    Each match has its ``template`` index, its ``label``, its zero-based word span ``[start, end)``, the ``fields``
    captured by named regions, and a ``score``: the fraction of the template's literal words, optional ones included,
    that matched. Matches are ordered by template and position. The longest match from each start is kept, unless it
    ends at the same position as the previous match. A null or empty text has no words and no matches.
    """
    automata = [(label, TemplateAutomaton(template)) for label, template in templates]

    def scan_text(data: bytes) -> tuple[int, list[tuple]]:
        words = _split_words(data)
        word_set = set(words)
        return len(words), [
            (template_idx, label, *match)
            for template_idx, (label, automaton) in enumerate(automata)
            if automaton.mandatory <= word_set
            for match in automaton.find(words, word_set)
        ]

    def scan_chunk(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scan_text(data) for data in texts.to_pylist()], _SCAN_RESULT_TYPE
        )

    return chunked_udf(scan_chunk, _SCAN_RESULT_TYPE, 4 << 20)(utf8(text))


@dataclass
class _State:
    """An NFA state that advances on a word matching ``word`` or ``pattern``, with epsilon transitions to ``skips``."""

    word: bytes | None = None
    pattern: re.Pattern | None = None
    region: str = ""
    skips: list[int] = field(default_factory=list)

    def takes(self, word: bytes) -> bool:
        return bool(self.pattern.fullmatch(word)) if self.pattern else word == self.word


class _Path(NamedTuple):
    """The path to a state: the number of literal template words matched and the words captured by named regions."""

    own_words: int = 0
    captured: tuple[tuple[str, bytes], ...] = ()


class TemplateAutomaton:
    """The NFA for a template. All active states advance together, so a match takes at most one step per state and word."""

    def __init__(self, template: str) -> None:
        self.mandatory: set[bytes] = set()
        self._states: list[_State] = []
        self._compile(template)
        self._own_words = sum(state.word is not None for state in self._states)
        self._initial = self._with_skips({0: _Path()})

    def find(
        self, words: list[bytes], word_set: set[bytes]
    ) -> Iterator[tuple[int, int, float, list[tuple[str, str]]]]:
        """Yield ``start, end, score, fields`` for each match in ``words``. ``word_set`` must equal ``set(words)``."""
        start_words = set()
        for state in map(self._states.__getitem__, self._initial):
            start_words.update(
                filter(state.pattern.fullmatch, word_set)
                if state.pattern
                else [state.word]
            )
        last_end = None
        for start in (pos for pos, word in enumerate(words) if word in start_words):
            end, path = self._longest_from(words, start)
            if path and end != last_end:
                last_end = end
                yield start, end, path.own_words / self._own_words, _extract_fields(
                    path
                )

    def _compile(self, template: str) -> None:
        optional_stack: list[_State] = []
        parts = [*_TAG_PATTERN.split(template), None, None]
        for literal_text, tag, attributes in zip(parts[::3], parts[1::3], parts[2::3]):
            words = _split_words(literal_text.encode())
            self._states += map(_State, words)
            self.mandatory.update([] if optional_stack else words)
            if tag == "beginOptional":
                optional_stack.append(_State(skips=[len(self._states) + 1]))
                self._states.append(optional_stack[-1])
            elif tag == "endOptional" and optional_stack:
                optional_stack.pop().skips.append(len(self._states))
            elif tag == "var":
                self._add_region(
                    _DEFAULT_REGION | dict(re.findall(r'(\w+)="([^"]*)"', attributes))
                )
            elif tag:
                raise ValueError(f"unexpected <<{tag}>> in a template")
        if optional_stack or "<<" in "".join(parts[::3]) or not self.mandatory:
            raise ValueError(
                f"a template needs well-formed, closed regions and a mandatory word: {template!r}"
            )
        self._states.append(_State())

    def _add_region(self, attributes: dict[str, str]) -> None:
        min_words, max_words = map(int, attributes["words"].split("-"))
        pattern = re.compile(attributes["match"].encode())
        exit_idx = len(self._states) + max_words
        self._states += [
            _State(
                None, pattern, attributes["name"], [exit_idx] * (consumed >= min_words)
            )
            for consumed in range(max_words)
        ]

    def _longest_from(self, words: list[bytes], start: int) -> tuple[int, _Path | None]:
        paths, longest = self._initial, (start, None)
        for pos in range(start, len(words)):
            next_paths = {}
            for state_idx, path in paths.items():
                if (state := self._states[state_idx]).takes(words[pos]):
                    captured = ((state.region, words[pos]),) if state.region else ()
                    next_paths[state_idx + 1] = _Path(
                        path.own_words + (state.word is not None),
                        path.captured + captured,
                    )
            if not next_paths:
                break
            paths = self._with_skips(next_paths)
            if len(self._states) - 1 in paths:
                longest = pos + 1, paths[len(self._states) - 1]
        return longest

    def _with_skips(self, paths: dict[int, _Path]) -> dict[int, _Path]:
        """Extend ``paths`` to its epsilon closure. Each state keeps the path that matched the most literal words."""
        pending = list(paths)
        while pending:
            state_idx = pending.pop()
            for target in self._states[state_idx].skips:
                if target not in paths or paths[target] < paths[state_idx]:
                    paths[target] = paths[state_idx]
                    pending.append(target)
        return paths


def _split_words(data: bytes) -> list[bytes]:
    return data.translate(_NORMALISATION_TABLE).split()


def _extract_fields(path: _Path) -> list[tuple[str, str]]:
    fields: dict[str, list[str]] = {}
    for name, word in path.captured:
        fields.setdefault(name, []).append(word.decode(errors="replace"))
    return [(name, " ".join(words)) for name, words in fields.items()]
