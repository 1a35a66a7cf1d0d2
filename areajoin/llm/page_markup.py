"""Markup heuristics for classifying HTML elements as content or boilerplate."""

import re

from areajoin.llm.dom import HEADING_TAGS, Node
from areajoin.plans.workers import pickle_module_by_value

pickle_module_by_value(__name__)

_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template textarea "
    "title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner comment complementary contentinfo dialog form menu menubar navigation search "
    "toolbar".split()
)
# Keywords in class names, ids and labels that commonly indicate boilerplate around an article.
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle adslot advert advertisement advertising adverts promo promotion sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "alert aside banner breadcrumb breadcrumbs comment commentlist comments consent cookie cookies copyright "
    "disclaimer disqus foot footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination paywall popup recommended related replies reply respond share sharing sidebar signup social "
    "subscribe subscription toolbar topbar trending widget".split()
)
_HEADER_WORDS = frozenset(["head", "header"])
_ARTICLE_WORDS = frozenset(["article", "entry", "post", "story"])
# Names such as "has-sidebar" or "tag-cookies" describe an element's context or topic, not the element itself.
_DESCRIPTIVE_NAME = re.compile(
    r"(?<!\S)(?:category|tag)[-_]\S+|(?<![a-z])(?:has|no|with|without)[-_]\S+"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Headings of sections that follow an article, and advert labels, in English, French, German and Spanish.
_APPENDIX_HEADING = re.compile(
    r"""(?: (?:\d+\ |readers?'?\ |user\ |no\ )? (?:comments|commentaires|kommentare|comentarios)
          | \d+\ (?:comment|repl(?:y|ies)|responses?)
          | (?:leave|add|post)\ a\ (?:comment|reply) | join\ the\ (?:conversation|discussion)
          | related\ (?:articles|posts|stories) | you\ (?:may|might)\ also\ like | share\ this(?:\ \w+)?
          | laisser\ un\ commentaire | articles\ similaires | à\ lire\ aussi
          | kommentar\ schreiben | ähnliche\ (?:artikel|beiträge)
          | deja\ un\ comentario | artículos\ relacionados
        ) (?:\ ?\(\d+\))? \ ?:?""",
    re.IGNORECASE | re.VERBOSE,
)
_ADVERT_LABEL = re.compile(
    r"advertisement|sponsored(?: content)?|publicité|anzeige|werbung|publicidad",
    re.IGNORECASE,
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def is_ignored(node: Node) -> bool:
    """Return whether the element is hidden or has a non-content tag, such as a script or form control."""
    hidden = node.attributes and (
        "hidden" in node.attributes
        or _get_attribute(node, "aria-hidden") == "true"
        or _HIDDEN_STYLE.search(_get_attribute(node, "style"))
    )
    return node.tag in _IGNORED_TAGS or bool(hidden)


def is_main(node: Node) -> bool:
    return node.tag == "main" or _get_attribute(node, "role") == "main"


def is_article(node: Node) -> bool:
    return (
        "article" in (node.tag, _get_attribute(node, "role"))
        or _get_attribute(node, "itemprop") == "articleBody"
    )


def is_boilerplate(node: Node, in_content: bool, in_sentence: bool) -> bool:
    """Return whether the element's markup identifies it as boilerplate, such as a menu or advert.

    An article's own header is not boilerplate. Within a sentence, keyword matching is limited to advert keywords.
    """
    # A heading's id repeats its text, and classes in a code block are for syntax highlighting, so skip both.
    attr_names = (
        ()
        if node.block.tag == "pre"
        else ("class",) if node.tag in HEADING_TAGS else ("class", "id", "aria-label")
    )
    attr_text = (
        " ".join(_get_attribute(node, name) for name in attr_names)
        if node.attributes
        else ""
    )
    words = _words(_DESCRIPTIVE_NAME.sub("", attr_text))
    if in_sentence:
        words &= _ADVERT_WORDS
    has_boilerplate_role = (
        _get_attribute(node, "role") in _BOILERPLATE_ROLES
        or _get_attribute(node, "itemprop") == "comment"
    )
    if (
        node.tag in _BOILERPLATE_TAGS
        or has_boilerplate_role
        or words & _BOILERPLATE_WORDS
    ):
        return True
    return (node.tag == "header" or bool(words & _HEADER_WORDS)) and not (
        in_content or words & _ARTICLE_WORDS
    )


def has_title_derived_id(section: Node, title: str) -> bool:
    """Return whether a section's only attribute is an id derived from its title, indicating topic rather than role."""
    words = _words(_get_attribute(section, "id"))
    return (
        section.attributes.keys() == {"id"}
        and words == _words(title)
        and not words <= _BOILERPLATE_WORDS
    )


def is_appendix_heading(text: str) -> bool:
    return bool(_APPENDIX_HEADING.fullmatch(text.strip()))


def is_advert_label(text: str) -> bool:
    return bool(_ADVERT_LABEL.fullmatch(text.strip()))


def _words(text: str) -> set[str]:
    return {word.lower() for word in _NAME_WORD.findall(text)}


def _get_attribute(node: Node, name: str) -> str:
    return (node.attributes and node.attributes.get(name)) or ""
