"""Texts of marked elements of web pages.

Pages are parsed with the standard library's tolerant parser, in Arrow batches; nothing has to
be well-formed. An element's text ends at its end tag; where that is missing, it ends where the
next element with the same mark begins, or with the page.
"""

from __future__ import annotations

from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Mark:
    """Elements with this tag, id and class, as far as they are given."""

    tag: str | None = None
    element_id: str | None = None
    css_class: str | None = None

    def fits(self, tag: str, attributes: dict[str, str | None]) -> bool:
        classes, wanted = (attributes.get("class") or "").split(), (self.css_class or "").split()
        return (self.tag in (None, tag) and self.element_id in (None, attributes.get("id"))
                and all(name in classes for name in wanted))


class _Reader(HTMLParser):
    def __init__(self, marks: dict[str, Mark]):
        super().__init__(convert_charrefs=True)
        self.marks = marks
        self.texts: dict[str, list[list[str]]] = {name: [] for name in marks}
        self.open: dict[str, list] = {}  # by mark: the element's tag, and how many such tags are open in it

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        for element in self.open.values():
            element[1] += element[0] == tag
        for name, mark in self.marks.items():
            if mark.fits(tag, dict(attrs)):
                self.open[name] = [tag, 1]
                self.texts[name].append([])

    def handle_endtag(self, tag: str) -> None:
        for name, element in list(self.open.items()):
            element[1] -= element[0] == tag
            if not element[1]:
                del self.open[name]

    def handle_data(self, data: str) -> None:
        for name in self.open:
            self.texts[name][-1].append(data)


def read_page(html: str | None, marks: dict[str, Mark]) -> dict[str, list[str | None]]:
    """For each mark, the trimmed texts of its elements in page order; a blank text is None."""
    reader = _Reader(marks)
    reader.feed(html or "")
    reader.close()
    return {name: ["".join(parts).strip() or None for parts in texts] for name, texts in reader.texts.items()}


def marked_texts(html: Column, marks: dict[str, Mark]) -> Column:
    """A struct with an array of texts per mark, for each whole page. A null page has no elements."""

    @F.pandas_udf(", ".join(f"{name} array<string>" for name in marks))
    def read(pages: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([read_page(page, marks) for page in pages], columns=list(marks))

    # Else Spark would test the texts, and so parse all pages, before joins that leave few of them.
    return read.asNondeterministic()(html)
