"""Synthetic web pages in many layouts, each labelled with its ground-truth main text.

A layout combines a page template, an article template and a comment template. The default weights
of ``BlockLabeller`` are fitted on ``SEEN_LAYOUTS``. ``UNSEEN_LAYOUTS`` is a held-out set that
shares no page, article or comment template with the seen layouts.
"""

import random
from itertools import product

from tests.llm.corpora import prose

PAGE_TEMPLATES = (
    "<header><h1>{site}</h1><nav>{menu}</nav></header><main>{story}{comments}</main>"
    "<aside>{extras}</aside><footer>{legal}</footer>",
    "<div class=topbar>{menu}</div><div class=content-sidebar-wrap>{story}"
    "<div class=sidebar>{extras}</div></div>{comments}<div id=footer>{legal}</div>",
    "<div>{menu}</div><div>{story}</div>{comments}<div>{extras}</div><div>{legal}</div>",
    "<form><table><tr><td>{menu}<td>{story}{comments}<td>{extras}</table></form>{legal}",
    "<div class=cookie-notice>{legal}</div>{menu}{story}{comments}",
    "<div role=banner>{site}{menu}</div><div class='layout side-by-side'><div>{story}{comments}"
    "</div><div role=complementary>{extras}</div></div><div role=contentinfo>{legal}</div>",
    "<section><div>{site}</div>{menu}</section><section>{story}</section>"
    "<section id=related>{extras}</section>{comments}<section>{legal}</section>",
)
ARTICLE_TEMPLATES = (
    "<article><h1>{title}</h1>{body}</article>",
    "<article><header><h1>{title}</h1><p>{byline}</p></header><div>{body}</div></article>",
    "<article><h2>{title}</h2>{body}<footer>{byline}</footer></article>",
    "<div class=post><h1>{title}</h1><div class=entry-content>{body}</div></div>",
    "<div><h1>{title}</h1>{body}</div>",
    "<div><h2>{title}</h2>{body}</div><div>{byline}</div>",
    "<div id=story><h1>{title}</h1>{body}</div>",
    "<div itemprop=articleBody><div><h1>{title}</h1></div><div><div>{body}</div></div></div>",
)
COMMENT_TEMPLATES = (
    ("", ""),
    (
        "<section id=comments><h2>Comments</h2>{}</section>",
        "<article><p>{}</p></article>",
    ),
    ("<ol class=comment-list>{}</ol>", "<li><p>{}</p>"),
    ("<section><h3>3 Comments</h3>{}</section>", "<article><p>{}</p></article>"),
    ("<div><h3>Readers say</h3>{}</div>", "<div><p>{}</p></div>"),
    (
        "<div id=discussion>{}</div>",
        "<div class=post><div class=content>{}</div></div>",
    ),
    ("<div><div><h4>Replies (2)</h4></div>{}</div>", "<blockquote>{}</blockquote>"),
)
SEEN_LAYOUTS = list(
    product(PAGE_TEMPLATES[:5], ARTICLE_TEMPLATES[:6], COMMENT_TEMPLATES[:5])
)
UNSEEN_LAYOUTS = list(
    product(PAGE_TEMPLATES[5:], ARTICLE_TEMPLATES[6:], COMMENT_TEMPLATES[5:])
)

# Article body fragments. Each {long} or {short} is a line of main text; {other} is boilerplate.
CONTENT_TEMPLATES = (
    *["<p>{long}</p>"] * 8,
    *["<p>{short}.</p>", "<h2>{short}</h2><p>{long}</p>", "<div><p>{long}</p></div>"]
    * 2,
    "<ul><li>{short}<li>{short}<li>{short}</ul>",
    "<div>{long}<br><br>{long}</div>",
    "<blockquote>{long}</blockquote>",
    "<table><tr><td>{short}<td>{short}</table>",
    "<p><a href=/source>{short}</a></p>",
    "<p>{short} cookies.</p>",
    "<div class=code><span class=comment>{short}</span></div>",
    "<section><h2>{short}</h2><p>{long}</p><p>{long}</p></section>",
    "<section id=social-history><h2>{short}</h2><p>{long}</p></section>",
)
BOILERPLATE_TEMPLATES = (
    *["<div class=ad-slot><p>{other}</p></div>", "<aside><p>{other}</p></aside>"] * 2,
    "<div class=share>{menu}</div>",
    "<form><p>{other}</p><label>Mail</label><input></form>",
    "<div class=newsletter><h3>Subscribe</h3><p>{other}</p></div>",
    "<section id=related-posts>{menu}</section>",
    "<div><div>Advertisement</div></div>",
    "<p class=notice>{long}</p>",
)


def make_labelled_page(layout: tuple, seed: int) -> tuple[str, str]:
    """Generate a page and return its HTML and expected main text."""
    page_template, article_template, (thread_template, comment_template) = layout
    rng = random.Random(seed)

    def make_text(min_words: int, max_words: int) -> str:
        return prose(rng.random(), rng.randint(min_words, max_words))

    def make_menu() -> str:
        links = (
            f"<li><a href=/x>{make_text(1, 5)} »</a>" for _ in range(rng.randint(2, 6))
        )
        return f"<ul>{''.join(links)}</ul>"

    fragments = rng.choices(CONTENT_TEMPLATES, k=rng.randint(0, 8)) + rng.choices(
        BOILERPLATE_TEMPLATES, k=seed % 7 // 3
    )
    rng.shuffle(fragments)
    lines, body = [make_text(3, 8)], ""
    for token in (
        "".join([CONTENT_TEMPLATES[0], *fragments])
        .replace("<", "\0<")
        .replace(">", ">\0")
        .split("\0")
    ):
        texts = {
            "long": f"{make_text(12, 70)}.",
            "short": make_text(2, 6),
            "other": f"{make_text(8, 50)}.",
        }
        body += (rendered := token.format(**texts, menu=make_menu()))
        lines += [rendered] * ("{long}" in token or "{short}" in token)
    comments = "".join(
        comment_template.format(f"{make_text(4, 120)}.")
        for _ in range(rng.randint(1, 4))
    )
    page = page_template.format(
        site=f"{make_text(1, 2)} daily",
        menu=make_menu(),
        story=article_template.format(
            title=lines[0], body=body, byline=f"By {make_text(2, 2)}"
        ),
        comments=thread_template.format(comments),
        extras=f"<h3>About</h3><p>{make_text(5, 25)}.</p>{make_menu()}",
        legal=f"<p>© {make_text(1, 12)}. All rights reserved.</p>",
    )
    return page, "\n".join(lines)


def make_labelled_pages(layouts: list[tuple], count: int) -> list[tuple[str, str]]:
    return [
        make_labelled_page(layouts[seed % len(layouts)], seed) for seed in range(count)
    ]
