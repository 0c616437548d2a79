r"""The chat template: typed content parts, a visitor that renders them, and a parser for the rendered text.

A turn is ``<|im_start|>role\ncontent<|im_end|>\n``. Every special token begins with ``<|``. Escaping inserts one
backslash wherever ``<`` and ``|`` are separated by zero or more backslashes, so text cannot inject a special token.
Removing that backslash restores the original text exactly.
"""

from __future__ import annotations

import io
import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple, Protocol
from urllib.parse import unquote

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_ESCAPABLE = re.compile(r"<(?=\\*+\|)")
_ESCAPED = re.compile(r"<\\(?=\\*+\|)")


def escape(text: str) -> str:
    """Escape anything in the text that could be parsed as a special token."""
    return _ESCAPABLE.sub(r"<\\", text)


def unescape(text: str) -> str:
    """Restore text escaped by ``escape``."""
    return _ESCAPED.sub("<", text)


class PartVisitor(Protocol):
    """Visitor interface with one method per content part type."""

    def visit_text(self, part: TextPart) -> None: ...

    def visit_image(self, part: ImagePart) -> None: ...

    def visit_audio(self, part: AudioPart) -> None: ...

    def visit_document(self, part: DocumentPart) -> None: ...

    def visit_other(self, part: OtherPart) -> None: ...


class TextPart(NamedTuple):
    """Plain text content."""

    text: str | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_text(self)


class ImagePart(NamedTuple):
    """An image attachment with its dimensions in pixels."""

    uri: str | None
    width: int | None
    height: int | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_image(self)


class AudioPart(NamedTuple):
    """An audio attachment with its duration."""

    uri: str | None
    seconds: float | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_audio(self)


class DocumentPart(NamedTuple):
    """A document attachment that the model processes page by page."""

    uri: str | None
    pages: int | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_document(self)


class OtherPart(NamedTuple):
    """A content part of an unrecognized type."""

    uri: str | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_other(self)


Part = TextPart | ImagePart | AudioPart | DocumentPart | OtherPart

PART_TYPES = {
    "text": TextPart,
    "image": ImagePart,
    "audio": AudioPart,
    "document": DocumentPart,
}


def parse_part(record: Mapping[str, object] | None) -> Part:
    """Build a content part from a record based on its ``type``, which defaults to text. Missing fields are None."""
    record = record or {}
    part_type = PART_TYPES.get(record.get("type") or "text", OtherPart)
    return part_type(*map(record.get, part_type._fields))


@dataclass(frozen=True)
class AttachmentTokenCosts:
    """Token costs for each attachment type. A missing or invalid size counts as one unit."""

    tile_pixels: int = 448
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 1024


class Attachment(NamedTuple):
    """An attachment reference, with its placeholder's starting code point offset and its token cost."""

    kind: str
    uri: str | None
    start: int
    tokens: int


@dataclass
class TurnRenderer:
    """Visitor that renders one turn, escaping text and replacing each attachment with a placeholder."""

    role: str
    expansion: AttachmentTokenCosts = AttachmentTokenCosts()
    attachments: list[Attachment] = field(default_factory=list)
    text_spans: list[tuple[int, int]] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.header = escape(self.role.replace("%", "%25").replace("\n", "%0A")) + "\n"
        self._written, self._waiting = io.StringIO(), []
        self._written.write(TURN_START + self.header)

    def visit_text(self, part: TextPart) -> None:
        # Buffer adjacent text parts and escape them together, since a special token could be split across them.
        self._waiting.append(part.text or "")

    def visit_image(self, part: ImagePart) -> None:
        tiles = math.prod(
            math.ceil(_size_or_default(side) / self.expansion.tile_pixels)
            for side in (part.width, part.height)
        )
        self._attach("image", part.uri, tiles * self.expansion.tokens_per_tile)

    def visit_audio(self, part: AudioPart) -> None:
        self._attach(
            "audio",
            part.uri,
            math.ceil(
                _size_or_default(part.seconds) * self.expansion.tokens_per_second
            ),
        )

    def visit_document(self, part: DocumentPart) -> None:
        self._attach(
            "document",
            part.uri,
            math.ceil(_size_or_default(part.pages)) * self.expansion.tokens_per_page,
        )

    def visit_other(self, part: OtherPart) -> None:
        self._attach("attachment", part.uri, 1)

    def finish(self) -> str:
        """Flush any buffered text and return the formatted turn."""
        self._write_text()
        return f"{self._written.getvalue()}{TURN_END}\n"

    def _attach(self, kind: str, uri: str | None, tokens: int) -> None:
        self._write_text()
        self.attachments.append(Attachment(kind, uri, self._written.tell(), tokens))
        self._written.write(f"<|{kind}|>")

    def _write_text(self) -> None:
        if text := escape("".join(self._waiting)):
            start = self._written.tell()
            self.text_spans.append((start, start + len(text)))
            self._written.write(text)
        self._waiting.clear()


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped content of each turn in formatted text, keeping attachment placeholders."""
    prefix, *turns = formatted.split(TURN_START)
    if prefix or not all(turn.endswith(TURN_END + "\n") for turn in turns):
        raise ValueError("The text is not a sequence of whole turns.")
    for turn in turns:
        role, _, content = turn.removesuffix(TURN_END + "\n").partition("\n")
        yield unquote(unescape(role)), unescape(content)


def _size_or_default(size: float | None) -> float:
    return size if size is not None and 0 < size < 2**31 else 1
