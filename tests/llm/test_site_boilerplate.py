"""Short documents made of boilerplate, and copies that carry a site's footer."""

from __future__ import annotations

from deskflow.llm import site_boilerplate


def test_documents_of_boilerplate_are_cleaned_and_copies_keep_their_text(spark):
    footers = ["All rights reserved.", "Subscribe to our newsletter", "Home | About | Contact"]
    rows = [(i, f"Article {i} has a text of its own.\n{footers[i % 3]}", f"site{i}") for i in range(18)]
    rows += [(50, "\n".join([*footers, "Own."]), "site0"), (51, footers[0], "site1")]
    copy = "A whole copied text.\nIt has two lines."
    rows += [(100 + i, f"{copy}\n{footers[0]}", f"site{i}") for i in range(6)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: (r.text, r.n_lines, r.n_removed_lines) for r in site_boilerplate.remove_boilerplate(documents).collect()}
    assert got[50] == ("Own.", 4, 3)
    assert got[51] == ("", 1, 1)
    assert all(got[100 + i] == (copy, 3, 1) for i in range(6))
