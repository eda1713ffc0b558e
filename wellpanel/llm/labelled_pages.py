"""A small synthetic labelled dataset for the block classifier: common page layouts filled with random words.

In a template, ``{+3-9}`` expands to 3 to 9 words of main text, and ``{3-9}`` to 3 to 9 words of boilerplate.
Square brackets mark a link, ``~`` turns the trailing words into a link, and ``(a|b)*`` expands to one to five
randomly chosen alternatives.
"""

import random
import re

from pyspark.sql import DataFrame, SparkSession

from wellpanel.sources.tables import create_small_table

_LINKS_TEMPLATE = "<ul>(<li>[{1-5}]</li>)*<li>[{1-3}]</li></ul>"
_MAIN_CONTENT_TEMPLATE = (
    "(<p>{+1-3}</p>|<p>{+4-40}</p>|<h2>{+1-8}</h2>|<li>{+1-12}</li>|LINKS)*"
)
_BOILERPLATE_TEMPLATE = _MAIN_CONTENT_TEMPLATE.replace("+", "")
_BODY_TEMPLATES = (
    "(<p>{+1-6}</p>)*",
    "(<p>{+30-120}</p><p>{+1-25}</p>)*",
    "<p>{+40-90}</p>(<h2>{+1-7}</h2><p>{+20-90}</p>)*",
    "<p>{+30-80}</p><ul>(<li>{+1-12}</li>)*</ul><blockquote>{+4-30}</blockquote><h3>{+1-4}</h3><p>{+25-60}</p>",
    "<p>{+30-70}</p><table>(<tr><td>{+1-3}</td><td>{+1-6}</td></tr>)*</table><pre>{+2-20}</pre><p>{+25-60}</p>",
    "<p>{+30-70}</p>(<p>{+4-30~}</p>)*<div>{+3-40}</div><p>{+20-60}</p>",
)
_LAYOUT_TEMPLATES = (
    "<nav>LINKS</nav><div class='ad'>{3-40}</div><article><h1>{+1-12}</h1>BODY</article><footer>{3-40}</footer>",
    "<header><h1>{1-3}</h1><p>{3-12}</p></header><main><h1>{+2-10}</h1>BODY LINKS</main>"
    "<aside><h3>{1-3}</h3><p>{20-90}</p>LINKS</aside><footer><p>{10-60}</p></footer>",
    "<div id='cookie-notice'><p>{20-60}</p></div><article><header><h1>{+2-10}</h1><p>{2-6}</p></header>BODY"
    "<div class='share'>LINKS</div><footer>{4-15}</footer></article>"
    "<section id='comments'><h2>{1-2}</h2>(<article><div>{1-4}</div><p>{3-120}</p></article>)*</section>",
    "<div>LINKS</div><div><p>{10-60}</p></div><article><h1>{+2-10}</h1>BODY<div class='promo'><p>{5-50}</p></div>"
    "<p>{+1-60}</p>LINKS</article><div><h2>{1-3}</h2>(<div><p>{3-90}</p></div>)*</div><div>{3-20}</div>",
    "<div class='header'>{1-8}</div><div class='menu'>LINKS</div><h1>{+2-10}</h1><div class='entry-content'>BODY</div>"
    "<div class='sidebar'><p>{10-70}</p></div><form><p>{5-30}</p></form><p>{3-25}</p>",
    "<main><article><header><h2>{+2-10}</h2></header>BODY</article><section><h3>{1-3}</h3>"
    "(<div><h4>[{3-9}]</h4><p>{8-40}</p></div>)*</section></main><div>{2-9} [{1-3}]</div>",
    "<div>{1-4}</div><div>LINKS</div><div><h1>{+2-10}</h1><p>{+40-90}</p>BODY</div>"
    "<div><h3>{1-3}</h3>LINKS<p>{3-14}</p></div><div>{3-14}</div>",
    "<table><tr><td>([{1-2}] )*</td></tr><tr><td>LINKS</td><td><h2>{+2-9}</h2><p>{+40-90}</p>BODY</td></tr>"
    "<tr><td>{2-8} [{1-3}]</td></tr></table>",
    "<div>([{1-2}] / )*</div><div><h1>{+2-10}</h1><div>{+25-90}</div>(<div>{+20-90}</div>)*</div>"
    "LINKS<div>{2-12}</div>",
    "<div><p>{15-50}</p></div><div>LINKS</div><div><div><h1>{+2-10}</h1><p>{+20-60}</p>BODY LINKS</div>"
    "<div><h3>{1-3}</h3>(<div><b>{1-3}</b><p>{5-90}</p></div>)*</div></div><div><p>{10-40}</p></div>",
    "<div>LINKS</div><div><h1>{+2-10}</h1><section>BODY</section>(<section><h2>{+1-6}</h2><p>{+20-90}</p></section>)*"
    "</div><div>(<p>{5-30}</p>)*</div>",
    "<main><div><h1>{+2-10}</h1><p>{+20-60}</p>BODY</div><div><h3>{1-3}</h3>(<div><p>{5-70}</p></div>)*</div></main>",
    "<div>{1-5}</div><article><h2>{+1-9}</h2><div><div><div>BODY</div>(<div><h3>{+1-4}</h3><p>{+1-60}</p></div>)*</div>"
    "</div><aside><h3>{1-6}</h3><p>{2-50}</p></aside></article><article><h2>{+1-9}</h2>BODY</article>",
    "<div>{1-4}</div>LINKS<h1>{+2-10}</h1><p>{+20-60}</p>BODY<p>{+20-60}</p>LINKS<h3>{1-3}</h3>LINKS<p>{3-14}</p>",
    "<p>{1-6}</p><p>([{1-2}] )*</p><p>{+20-60}</p>BODY<p>{+20-60}</p><p>([{1-2}] )*</p><div>{3-14}</div>",
    f"<article>{_MAIN_CONTENT_TEMPLATE}</article>",
    f"<nav>{_BOILERPLATE_TEMPLATE}</nav><article>{_MAIN_CONTENT_TEMPLATE * 2}</article><footer>{_BOILERPLATE_TEMPLATE}</footer>",
    f"{_BOILERPLATE_TEMPLATE}<main>{_MAIN_CONTENT_TEMPLATE}<p>{{+1-9}}</p></main>{_BOILERPLATE_TEMPLATE}",
    f"<div>{_BOILERPLATE_TEMPLATE}</div><div><h1>{{+1-9}}</h1><p>{{+30-60}}</p>{_MAIN_CONTENT_TEMPLATE}</div><div>{_BOILERPLATE_TEMPLATE}</div>",
    "<p>([{1-2}] )*</p><h1>{+1-10}</h1>BODY LINKS",
    "BODY",
    "<header>{1-6}<nav>LINKS</nav></header>LINKS<footer><p>{5-40}</p></footer>",
)
_PAGES_PER_TEMPLATE = 3
_REPEAT_GROUP_PATTERN = re.compile(r"\(([^()]*)\)\*")


def generate_labelled_pages(spark: SparkSession, seed: int = 0) -> DataFrame:
    """Generate ``(html, text)`` rows for every layout and body template, where ``text`` is the expected main text."""
    rng = random.Random(seed)
    templates = [
        layout.replace("BODY", body)
        for layout in _LAYOUT_TEMPLATES
        for body in _BODY_TEMPLATES
    ]
    pages = [
        _render_template(template, rng) for template in templates * _PAGES_PER_TEMPLATE
    ]
    return create_small_table(spark, pages, "html string, text string")


def _render_template(template: str, rng: random.Random) -> tuple[str, str]:
    main_blocks = []

    def fill_placeholder(match: re.Match) -> str:
        is_main, min_words, max_words, has_trailing_link = match.groups()
        words = [
            f"w{rng.randrange(10**6)}"
            for _ in range(rng.randint(int(min_words), int(max_words)))
        ]
        if is_main:
            main_blocks.append(" ".join(words))
        if has_trailing_link:
            start = rng.randrange(len(words) // 4, len(words))
            words[start:] = [f"[{' '.join(words[start:])}]"]
        return " ".join(words)

    def expand_group(match: re.Match) -> str:
        return "".join(rng.choices(match[1].split("|"), k=rng.randint(1, 5)))

    expanded = _REPEAT_GROUP_PATTERN.sub(
        expand_group,
        _REPEAT_GROUP_PATTERN.sub(expand_group, template).replace(
            "LINKS", _LINKS_TEMPLATE
        ),
    )
    html = re.sub(r"\{(\+?)(\d+)-(\d+)(~?)\}", fill_placeholder, expanded)
    return html.replace("[", "<a href='/'>").replace("]", "</a>"), "\n\n".join(
        main_blocks
    )
