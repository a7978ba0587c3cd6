"""Extract visible text from raw HTML pages."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.frames import with_struct_fields
from tillcast.llm.html_layout import render
from tillcast.llm.html_tree import parse_page


def extract_page(html: str | None) -> dict[str, str | None]:
    """Extract the ``title`` and ``text`` of a single HTML page."""
    title, body = parse_page(html or "")
    return {"title": title, "text": render(body)}


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``title`` and visible ``text`` columns extracted from the ``html`` column.

    Paragraphs and headings are separated by a blank line, other blocks by a newline. List items get a marker and
    indentation, table cells are aligned in columns, and preformatted text keeps its whitespace. Scripts, comments
    and content hidden on desktop by attributes or CSS are dropped. Menus and footers are visible, so they are
    kept; the line deduplication step removes them.

    Malformed markup is repaired as in a browser and never raises an error. A null or empty page yields empty text,
    and a missing title yields a null ``title``. Rows are processed independently, with no shuffle.
    """
    result_type = pa.struct({"title": pa.string(), "text": pa.string()})

    @F.arrow_udf("title string, text string")
    def extract_visible_text(batch: pa.Array) -> pa.Array:
        return pa.array([extract_page(page.as_py()) for page in batch], result_type)

    return with_struct_fields(pages, extract_visible_text("html"))
