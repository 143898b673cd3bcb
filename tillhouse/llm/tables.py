"""Input table definitions for the corpus in a data directory."""

from tillhouse.schema import struct_of
from tillhouse.sources.inputs import InputTable

# Training documents; `source` is the host that a document came from.
DOCUMENTS = InputTable(
    "documents",
    struct_of(
        doc_id="long", text="string", lang="string", source="string", n_chars="long"
    ),
)
# Crawled web pages.
PAGES = InputTable("pages", struct_of(page_id="long", url="string", html="string"))
# Evaluation items, which must not leak into the training data.
BENCHMARK = InputTable("benchmark", struct_of(item_id="long", text="string"))
