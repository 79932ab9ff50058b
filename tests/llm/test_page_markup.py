"""Page text with odd markup, and articles that nothing marks; pages made up for this test or read from the test tables."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from dimforge.llm.extraction import learn_field, main_text, page_blocks


@pytest.mark.parametrize("html,texts", [
    ("<p>one <svg/> two</p><p>three</p><svg><text>no</text></svg>", ["one two", "three"]),
    ("<p>one <button>no<p>two</p><button>no</button><p>three</p>", ["one", "two", "three"]),
    ("<p>one<select><option>no</select> two</p>", ["one two"]),
    ("<noscript><p>no</p></noscript><p>one</p>", ["one"]),
    ("<iframe src='x'><p>one</p><p>two</p>", ["one", "two"]),
    ("<iframe/><p>one</p><iframe></iframe><p>two</p>", ["one", "two"]),
    ("<script>a < b; '<p>no</p>'</script ><p>one</p><script>no", ["one"]),
    ("<textarea>no</textarea><div>one<svg width='1'>no</div><div>two", ["one", "two"]),
])
def test_silent_elements_end(html, texts):
    assert [b.text for b in page_blocks(html)] == texts


def test_unmarked_articles_are_found(spark, data_root):
    pages = spark.read.parquet(os.path.join(data_root, "sf0.1", "pages.parquet")).where("page_id % 4 = 0")
    field = learn_field(pages)
    plain = F.regexp_replace("html", r"(?i)<(/?)(article|main)\b", "<$1div")
    plain = F.regexp_replace(plain, r"(?i)role\s*=\s*[\"']?main[\"']?", "")
    before = dict(main_text(pages, field).select("page_id", "text").collect())
    after = dict(main_text(pages.withColumn("html", plain), field).select("page_id", "text").collect())
    assert not [i for i, text in after.items() if before[i] and not text]
    same = sum(re.sub(r"\s+", " ", before[i]) == re.sub(r"\s+", " ", after[i]) for i in before)
    assert same >= 0.95 * len(before)
