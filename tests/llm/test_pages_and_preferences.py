"""Page layout and preference data on hand-written input, made up for the tests."""

from __future__ import annotations

from tracklake.llm.html_layout import page_text, visible_text
from tracklake.llm.preferences import format_preferences


def test_layout_of_lists_tables_and_hidden_parts():
    html = """<title>no</title><p>One<br>two<p>three <b>four</b><div style="display:none">no</div>
      <ul><li>a<li>b</ul><ol><li>c</ol><table><tr><th>Name<th>N<tr><td>abcd<td>1</table>
      <pre>x\n  y</pre><span hidden>no</span>&lt;end&gt;<script>if (a < b) "</p>"</script>"""
    assert visible_text(html) == ("One\ntwo\n\nthree four\n\n- a\n- b\n\n1. c\n\nName  N\nabcd  1\n\nx\n  y\n\n<end>")
    assert [visible_text(h) for h in (None, "", "<p>", "a < b", "<div>" * 5000 + "deep")] == ["", "", "", "a < b", "deep"]


def test_stray_quotes_leave_the_text_visible():
    assert visible_text("""<p class="a"">Hello <a href="x">link</a> and <b id="y">more</b>""") == "Hello link and more"
    assert visible_text("""<a title='it's'>one</a> <a title='x > y' href = "a>b">two</a> <i id=a="b>three</i> "four\"""") == 'one two three "four"'


def test_cells_outside_their_place_are_kept():
    assert visible_text("<table><form><tr><td>x<td>y</tr><tr><td>long<td>z</tr></form></table>") == "x     y\nlong  z"
    assert visible_text("<div>a<td>x</td>b</div>") == "a\nx\nb"
    assert visible_text("<body>a<td>x</td>b<ul><li>c<td>d</td></ul>") == "a\nx\nb\n\n- c\n  d"
    assert visible_text("<table><tr><td><div>a<table><div><tr><td>b</div></table></div><td>c</table>") == "a\n\nb\nc"


def test_cells_keep_their_columns():
    """Also with cells of several lines and cells that cover columns or rows."""
    assert visible_text("<table><tr><td>a<br>b<td>c<tr><td>long<td>d<br>e<br>f</table>") == "a     c\nb\nlong  d\n      e\n      f"
    assert visible_text("""<table><tr><th colspan=2>Both columns<th>N<tr><td rowspan="2">left<td>x<td>1<tr><td>y<td>2<tr><td>z</table>"""
                        ) == "Both columns  N\nleft  x  1\n      y  2\nz"
    assert visible_text("<table><tr><td colspan=0>a<td colspan=x>b<tr><td colspan=99999>c<td>d</table>") == "a  b\nc     d"
    assert visible_text("<table><tr><td><p>One<p>Two<td>three</table>") == "One\n\nTwo\nthree"


def test_lists_are_numbered_from_their_start():
    assert visible_text("<ol start=5><li>a<li value='9'>b<li>c</ol><ol><li>d</ol>") == "5. a\n9. b\n10. c\n\n1. d"


def test_empty_and_very_long_pages(spark):
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "<p>word</p>" * 200_000)], "page_id long, html string")
    got = {r.page_id: r.text for r in rows.select("page_id", page_text("html").alias("text")).collect()}
    assert got == {1: "", 2: "", 3: "\n\n".join(["word"] * 200_000)}
    assert rows.limit(0).select(page_text("html")).count() == 0


def test_shared_turns_become_the_prompt(spark):
    q, a, b = ("user", "Hi?"), ("assistant", "Yes."), ("assistant", "No.")
    turns = "array<struct<role:string,text:string>>"
    pairs = spark.createDataFrame([(1, [q, a], [q, b], "x"), (2, [q], [q], "x"), (3, None, [b], "x"), (4, [q, a], [q], "x")],
                                  f"id int, chosen {turns}, rejected {turns}, prompt string")
    got = {r.id: r for r in format_preferences(pairs).collect()}
    assert got[1].prompt == "<|user|>\nHi?<|end|>\n" and got[1].prompt_turns == 1
    assert [tuple(p) for p in got[1].chosen] == [("<|assistant|>\n", False), ("Yes.<|end|>\n", True)]
    assert got[1].rejected[1].text == "No.<|end|>\n"
    assert (got[2].chosen, got[2].rejected) == ([], [])
    assert got[3].prompt == "" and len(got[3].rejected) == 2
    assert (got[4].prompt_turns, got[4].rejected, len(got[4].chosen)) == (1, [], 2)
