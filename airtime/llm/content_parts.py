"""Typed content parts of a chat message, and the visitor that renders them.

A part is a struct whose ``type`` is ``text``, ``image``, ``audio`` or ``document``. A visitor has
one method per type, each building a column expression, so it is evaluated natively by Spark.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtime.llm.chat_template import ChatTemplate

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "milliseconds": "int",
    "pages": "int",
}


def text_part(text: Column) -> Column:
    """Build a text part."""
    return _make_part("text", text=text)


def image_part(uri: Column, width: Column, height: Column) -> Column:
    """Build an image part with its dimensions in pixels."""
    return _make_part("image", uri=uri, width=width, height=height)


def audio_part(uri: Column, milliseconds: Column) -> Column:
    """Build an audio part with its duration."""
    return _make_part("audio", uri=uri, milliseconds=milliseconds)


def document_part(uri: Column, pages: Column) -> Column:
    """Build a document part with its page count."""
    return _make_part("document", uri=uri, pages=pages)


def _make_part(part_type: str, **fields: Column) -> Column:
    values = {"type": part_type, **fields}
    return F.struct(
        *(
            F.lit(values.get(name)).cast(dtype).alias(name)
            for name, dtype in PART_FIELDS.items()
        )
    )


class PartVisitor(ABC):
    """Base class for building a column expression from a part of any type."""

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's type. Null parts and unknown types are treated as text."""
        return (
            F.when(part["type"] == "image", self.visit_image(part))
            .when(part["type"] == "audio", self.visit_audio(part))
            .when(part["type"] == "document", self.visit_document(part))
            .otherwise(self.visit_text(part))
        )

    @abstractmethod
    def visit_text(self, part: Column) -> Column:
        """Build the expression for a text part with ``text``."""

    @abstractmethod
    def visit_image(self, part: Column) -> Column:
        """Build the expression for an image part with ``uri``, ``width`` and ``height``."""

    @abstractmethod
    def visit_audio(self, part: Column) -> Column:
        """Build the expression for an audio part with ``uri`` and ``milliseconds``."""

    @abstractmethod
    def visit_document(self, part: Column) -> Column:
        """Build the expression for a document part with ``uri`` and ``pages``."""


@dataclass(frozen=True)
class AttachmentExpansion:
    """Settings for the number of tokens a model's encoders produce per attachment.

    Images use one token per square patch, audio one per frame, and documents a fixed number per
    page. Partial units are rounded up, and a null or non-positive size counts as one unit.
    """

    patch_pixels: int = 28
    frame_milliseconds: int = 40
    page_tokens: int = 256


@dataclass(frozen=True)
class PartRenderer(PartVisitor):
    """Renders a part as template ``text``, with ``attachment`` metadata for placeholders."""

    template: ChatTemplate
    expansion: AttachmentExpansion = AttachmentExpansion()

    def visit_text(self, part: Column) -> Column:
        text = self.template.escape(F.coalesce(part["text"], F.lit("")))
        return F.struct(text.alias("text"), F.lit(None).alias("attachment"))

    def visit_image(self, part: Column) -> Column:
        patch_cols, patch_rows = (
            _count_units(part[dim], self.expansion.patch_pixels)
            for dim in ("width", "height")
        )
        return _make_placeholder(self.template.image, part, patch_cols * patch_rows)

    def visit_audio(self, part: Column) -> Column:
        frames = _count_units(part["milliseconds"], self.expansion.frame_milliseconds)
        return _make_placeholder(self.template.audio, part, frames)

    def visit_document(self, part: Column) -> Column:
        tokens = _count_units(part["pages"], 1) * self.expansion.page_tokens
        return _make_placeholder(self.template.document, part, tokens)


def _count_units(size: Column, unit_size: int) -> Column:
    return F.greatest(F.ceil(size / unit_size), F.lit(1))


def _make_placeholder(control: str, part: Column, tokens: Column) -> Column:
    attachment_fields = (part[name].alias(name) for name in ("type", "uri"))
    attachment = F.struct(*attachment_fields, tokens.alias("tokens"))
    return F.struct(F.lit(control).alias("text"), attachment.alias("attachment"))
