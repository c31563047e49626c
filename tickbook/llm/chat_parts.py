"""Typed chat message parts and the visitor that renders them with the chat template."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, fields
from math import ceil, isfinite, sqrt
from typing import Any, Protocol

BOS_TOKEN = "<s>"
ASSISTANT = "assistant"
# Opening and closing delimiters by role. Other roles use a header containing the role name.
TURN_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("[REPLY]", "</s>"),
}
ROLE_OPEN = "[ROLE]"
ROLE_BODY = "[BODY]"
ROLE_CLOSE = "[/ROLE]"
PLACEHOLDER_OPEN, PLACEHOLDER_CLOSE = "<|", "|>"
CONTROL_STRINGS = (
    BOS_TOKEN,
    *sum(TURN_DELIMITERS.values(), ()),
    ROLE_OPEN,
    ROLE_BODY,
    ROLE_CLOSE,
)

CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
NEEDS_ESCAPE = re.compile(
    "|".join(map(re.escape, ("\\", PLACEHOLDER_OPEN, *CONTROL_STRINGS)))
)
ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def escape(text: str) -> str:
    """Insert a backslash after each control string's first character, and double backslashes."""
    return NEEDS_ESCAPE.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", text)


def unescape(text: str) -> str:
    """Remove the backslashes added by ``escape``."""
    return ESCAPED.sub(r"\1", text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped text of each turn. Attachments remain as placeholders."""
    roles = {opening: role for role, (opening, _) in TURN_DELIMITERS.items()}
    _, *items = CONTROL_PATTERN.split(formatted)
    custom_role = ""
    for delimiter, text in zip(items[::2], items[1::2], strict=True):
        if delimiter == ROLE_OPEN:
            custom_role = unescape(text)
        elif delimiter == ROLE_BODY or delimiter in roles:
            yield roles.get(delimiter, custom_role), unescape(text)


class PartVisitor(Protocol):
    """Visitor interface with one method per message part type."""

    def visit_text(self, part: "Text") -> None: ...
    def visit_image(self, part: "Image") -> None: ...
    def visit_audio(self, part: "Audio") -> None: ...
    def visit_document(self, part: "Document") -> None: ...


@dataclass(frozen=True)
class Text:
    """The text content of a message."""

    text: str | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_text(self)


@dataclass(frozen=True)
class Image:
    """An image attachment, with its dimensions in pixels."""

    uri: str | None
    width: int | None
    height: int | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_image(self)


@dataclass(frozen=True)
class Audio:
    """An audio attachment."""

    uri: str | None
    seconds: float | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_audio(self)


@dataclass(frozen=True)
class Document:
    """A document attachment."""

    uri: str | None
    pages: int | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_document(self)


Part = Text | Image | Audio | Document
PART_TYPES = {"text": Text, "image": Image, "audio": Audio, "document": Document}


def parse_part(record: Mapping[str, Any]) -> Part:
    """Parse a part struct. Unknown kinds become ``Document`` if they have a URI, else ``Text``."""
    part_cls = PART_TYPES.get(
        record.get("kind"), Document if record.get("uri") else Text
    )
    return part_cls(*(record.get(part_field.name) for part_field in fields(part_cls)))


def _positive_or_default(value: float | None, default: float) -> float:
    return value if value is not None and isfinite(value) and value > 0 else default


@dataclass(frozen=True)
class TokenCosts:
    """Calculates the number of tokens a model's encoders produce for an attachment.

    Missing or non-positive sizes default to the maximum image size, one second or one page.
    """

    patch_pixels: int = 28
    max_image_pixels: int = 1024 * 1024
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256

    def image(self, part: Image) -> int:
        """Count one token per patch, after downscaling images over ``max_image_pixels``."""
        side = sqrt(self.max_image_pixels)
        width = _positive_or_default(part.width, side)
        height = _positive_or_default(part.height, side)
        patch_size = self.patch_pixels * max(1, sqrt(width * height) / side)
        return ceil(width / patch_size) * ceil(height / patch_size)

    def audio(self, part: Audio) -> int:
        """Count one token per audio frame."""
        return ceil(_positive_or_default(part.seconds, 1) * self.tokens_per_second)

    def document(self, part: Document) -> int:
        """Count a fixed number of tokens per page."""
        return int(_positive_or_default(part.pages, 1)) * self.tokens_per_page


@dataclass
class TurnFormatter:
    """Visitor that renders turns and records loss spans and attachments by code point offset."""

    costs: TokenCosts
    length: int = len(BOS_TOKEN)
    n_turns: int = 0
    loss_spans: list[dict] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)
    _written: list[str] = field(default_factory=lambda: [BOS_TOKEN])
    _pending_texts: list[str] = field(default_factory=list)
    _learned: bool = False

    @property
    def text(self) -> str:
        """The formatted text written so far."""
        return "".join(self._written)

    def add_turn(self, role: str, parts: list[Part]) -> None:
        """Append a turn wrapped in its role's delimiters."""
        header = f"{ROLE_OPEN}{escape(role)}{ROLE_BODY}"
        opening, closing = TURN_DELIMITERS.get(role, (header, ROLE_CLOSE))
        self._learned = role == ASSISTANT
        self._write(opening)
        for part in parts:
            part.accept(self)
        self._flush_texts()
        self._write(closing)
        self.n_turns += 1

    def visit_text(self, part: Text) -> None:
        self._pending_texts.append(part.text or "")

    def visit_image(self, part: Image) -> None:
        self._attach("image", part.uri, self.costs.image(part))

    def visit_audio(self, part: Audio) -> None:
        self._attach("audio", part.uri, self.costs.audio(part))

    def visit_document(self, part: Document) -> None:
        self._attach("document", part.uri, self.costs.document(part))

    def _write(self, text: str) -> dict:
        span = {"start": self.length, "end": self.length + len(text)}
        self._written.append(text)
        self.length += len(text)
        return span

    def _flush_texts(self) -> None:
        """Escape and write buffered text parts together, since a control string may span them."""
        text = escape("".join(self._pending_texts))
        self._pending_texts.clear()
        span = self._write(text)
        if text and self._learned:
            self.loss_spans.append(span)

    def _attach(self, kind: str, uri: str | None, n_tokens: int) -> None:
        self._flush_texts()
        span = self._write(
            f"{PLACEHOLDER_OPEN}{kind}_{len(self.attachments)}{PLACEHOLDER_CLOSE}"
        )
        self.attachments.append(
            {"kind": kind, "uri": uri, "n_tokens": n_tokens, **span}
        )
