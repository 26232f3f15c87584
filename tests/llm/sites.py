"""Synthetic HTML pages modelled on common site layouts. ``[[...]]`` marks the expected article text."""

from __future__ import annotations

import re

from tests.llm.corpus import generate_prose

_LINKS = (
    "<ul>"
    + "".join(f"<li><a href=/{n}>{generate_prose(n, 3)}</a></li>" for n in range(5))
    + "</ul>"
)
_OTHER_TEXTS = [f"{generate_prose(n, 35)}." for n in range(40, 46)]
_TITLE = "[[How the harbour was built]]"
_PART = "[[The second pier]]"
_ONE, _TWO, _THREE = (
    f"[[{generate_prose(seed, num_words)}.]]"
    for seed, num_words in [(21, 70), (22, 40), (23, 55)]
)
_BODY = f"<p>{_ONE}</p><h2>{_PART}</h2><p>{_TWO}</p><p>{_THREE}</p>"

_ANNOTATED_PAGES = {
    "a blog theme": f"""<div id=page class=site><a class=skip-link href=#c>Skip to content</a>
        <header id=masthead class=site-header><p class=site-title><a href=/>Blog</a><nav>{_LINKS}</nav>
        </header><div id=content class=site-content><main id=main class=site-main>
        <article id=post-12 class="post-12 post type-post status-publish hentry category-news tag-search">
        <header class=entry-header><h1 class=entry-title>{_TITLE}</h1></header><div class=entry-content>
        {_BODY}<div class="sharedaddy sd-sharing-enabled"><h3>Share this:</h3>{_LINKS}</div></div>
        <footer class=entry-footer>Posted in <a href=/n>News</a></footer></article>
        <div id=comments class=comments-area><h2 class=comments-title>2 thoughts</h2><ol class=comment-list>
        <li class=comment><article class=comment-body><p>{_OTHER_TEXTS[0]}</article></ol></div></main>
        <aside id=secondary class=widget-area><p>{_OTHER_TEXTS[1]}</aside></div></div>""",
    "a wiki": f"""<div id=content class=page-body role=main><h1 id=firstHeading>{_TITLE}</h1>
        <div id=bodyContent><div class=parser-output><p>{_ONE}</p>
        <div id=toc class=toc role=navigation><h2>Contents</h2>{_LINKS}</div>
        <div class="heading heading2"><h2 id=Legal_status>{_PART}</h2></div><p>{_TWO}</p>
        <table class=wikitable><tbody><tr><th>[[Year]]<th>[[Ships]]<tr><td>[[1901]]<td>[[14]]</table>
        <p>{_THREE}</p></div></div></div><div id=site-navigation><h2>Navigation menu</h2>{_LINKS}</div>
        <div id=footer role=contentinfo><ul><li>{_OTHER_TEXTS[0]}</ul></div>""",
    "a manual": f"""<div class=related role=navigation><h3>Navigation</h3>{_LINKS}</div><div class=document>
        <div class=documentwrapper><div class=body role=main><section id=search-menu><h1>{_TITLE}</h1>
        <p>{_ONE}</p><div class="highlight-python notranslate"><div class=highlight><pre>[[x = 1]]</pre></div>
        </div><section id=comments-in-code><h2>{_PART}</h2><p>{_TWO}</p><div class="admonition warning">
        <p class=admonition-title>[[Warning]]</p><p>{_THREE}</p></div></section></section></div></div>
        <div class=docsidebar role=navigation><h3>Quick search</h3>{_LINKS}</div></div>
        <div class=footer>Copyright 2020.</div>""",
    "a block for each paragraph": f"""<header>{_LINKS}</header><main><article>
        <div class=sc-1a2b><h1>{_TITLE}</h1></div><div class=sc-9f3c><p>{_ONE}</p></div>
        <div class=sc-77aa data-component=ad-slot><p>Advertisement</p></div>
        <div class=sc-4d5e><h2>{_PART}</h2></div><div class=sc-9f3c><p>{_TWO}</p></div>
        <div class=sc-9f3c><p>[[It sank.]]</p></div><div class=sc-9f3c><p>{_THREE}</p></div>
        <section aria-label=Comments><p>{_OTHER_TEXTS[0]}</p></section></article></main>""",
    "utility classes": f"""<div class="flex min-h-screen"><div class="w-64 border-r">{_LINKS}</div>
        <div class="flex-1 px-4"><h1 class="text-3xl font-bold">{_TITLE}</h1>
        <div class="prose mx-auto">{_BODY}</div></div></div><div class="text-sm py-8">All rights reserved""",
    "web components": f"""<app-root><app-header><h1>Site</h1><p>{_OTHER_TEXTS[3]}</p></app-header><blog-post>
        <h1>{_TITLE}</h1><p>{_ONE}</p><ad-banner><p>{_OTHER_TEXTS[0]}</p></ad-banner><p>{_TWO}</p></blog-post>
        <comment-list><p>{_OTHER_TEXTS[1]}</p><p>{_OTHER_TEXTS[2]}</p></comment-list>
        <app-footer>All rights reserved</app-footer></app-root>""",
    "adverts in inline wrappers": f"""<article><h1>{_TITLE}</h1><p>{_ONE}</p>
        <ins class=advert>{_OTHER_TEXTS[0]}</ins><p>{_TWO}</p><span class=sponsored><p>{_OTHER_TEXTS[1]}</p></span>
        <p>{_THREE}</p><span class=comments>{_OTHER_TEXTS[2]}</span></article>""",
    "a lead apart from the body": f"""<div class=top>{_LINKS}</div><main><div class=hero><h1>{_TITLE}</h1>
        <p class=standfirst>{_TWO}</p></div><div class=columns><div class=article-body><p>{_ONE}</p>
        <blockquote><p>[[We never slept.]]</p></blockquote><p>{_THREE}</p></div>
        <div class=right-rail><h2>Most read</h2>{_LINKS}</div></div></main>""",
    "a recipe": f"""<nav>{_LINKS}</nav><article class=recipe><h1>{_TITLE}</h1><p>{_TWO}</p>
        <div class=ingredients><h2>[[Ingredients]]</h2><ul><li>[[2 eggs]]<li>[[Salt]]<li>[[Flour]]</ul></div>
        <div class=method><h2>[[Method]]</h2><ol><li>{_ONE}<li>[[Serve.]]</ol></div></article>
        <section class=reviews><h2>Reviews</h2><div class=review><p>{_OTHER_TEXTS[0]}</div></section>""",
    "a hosted diary": f"""<div class=header-outer><h1 class=title>My diary</h1></div><div class=main-outer>
        <div class="widget Blog" id=Blog1><div class="post hentry"><h3 class=post-title>{_TITLE}</h3>
        <div class="post-body entry-content">{_ONE}<br><br>{_TWO}<br><br>{_THREE}</div>
        <div class=post-footer>Posted by <a href=/me>me</a></div></div>
        <div class=comments id=comments><h4>1 comment:</h4><p>{_OTHER_TEXTS[0]}</div></div></div>
        <div class="sidebar section"><div class="widget Profile"><h2>About me</h2>{_OTHER_TEXTS[1]}</div></div>""",
    "a page builder": f"""<header>{_LINKS}</header><div class=builder><div class=builder-widget-wrap>
        <div class="builder-widget builder-widget-heading"><h1>{_TITLE}</h1></div>
        <div class="builder-widget builder-widget-text-editor"><div class=builder-widget-container>{_BODY}
        </div></div></div></div><footer>{_OTHER_TEXTS[0]}</footer>""",
    "mismatched headings": f"""<div id=menu>{_LINKS}</div><div id=text><h1>{_TITLE}</h2>{_ONE}
        <h3>{_PART}</h2>{_TWO}</div><div id=foot>{_OTHER_TEXTS[0]}</div>""",
}

SITES = {
    site_type: re.sub(r"\[\[|\]\]", "", page)
    for site_type, page in _ANNOTATED_PAGES.items()
}
ARTICLES = {
    site_type: "\n".join(re.findall(r"\[\[(.*?)\]\]", page))
    for site_type, page in _ANNOTATED_PAGES.items()
}
