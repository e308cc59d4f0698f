"""Classification of HTML elements as boilerplate or content, based on their tag and attributes."""

import re
from enum import IntEnum
from functools import lru_cache
from typing import NamedTuple

HEADING_TAGS = {f"h{level}" for level in range(1, 7)}

# HTML tags and ARIA roles that indicate boilerplate.
BOILERPLATE_TAGS = set("aside button dialog footer header menu nav select svg".split())
BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)

# Keywords in a class or id. Ambiguous ones count only in a name made up entirely of boilerplate and layout words, so
# "share-buttons" matches but "share-price" does not. Strong keywords also count as the last word of any name.
COMMENT_WORDS = {"comment", "comments", "replies"}
STRONG_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement adverts breadcrumbs comments footer nav navbar sidebar".split()
)
BOILERPLATE_WORDS = STRONG_BOILERPLATE_WORDS.union(
    COMMENT_WORDS,
    "adsbygoogle banner breadcrumb consent cookie cookies header masthead menu modal navigation newsletter notice "
    "pagination popup promo related share sharing social sponsor sponsored subscribe".split(),
)
LAYOUT_WORDS = set(
    "area article articles author bar block body bottom box button buttons column container content form global icons "
    "inline inner item items left link links list main mobile outer overlay page panel post posts primary reader right "
    "secondary section signup site slot sticky stories text thread title tools top unit user widget wrap "
    "wrapper".split()
)

# A name that starts with one of these describes a topic or state, as in "tag-cookies" or "with-sidebar".
MODIFIER_WORDS = set("category has is no tag topic with without".split())

# A header whose name contains one of these is a content header rather than a site header.
CONTENT_WORDS = set("article chapter entry post section story".split())

ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class BoilerplateMark(IntEnum):
    """Confidence that an element is boilerplate. Evidence from a site's pages can override a ``NAMED`` mark."""

    NONE = 0
    NAMED = 1
    REMARKS = 2
    TAGGED = 3


class ElementKind(NamedTuple):
    """An element's classification. Alignment requires the same ``label``: the tag and first id or class, sans digits."""

    tag: str
    label: str
    mark: BoilerplateMark = BoilerplateMark.NONE
    is_article: bool = False
    is_header: bool = False
    names_text: bool = False


@lru_cache(maxsize=4096)
def classify(tag: str, attributes: str) -> ElementKind:
    attrs = {
        name.lower(): "".join(value)
        for name, *value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    role, itemprop, style = (
        attrs.get(key, "").lower().replace(" ", "")
        for key in ("role", "itemprop", "style")
    )
    names = [name for key in ("id", "class") for name in attrs.get(key, "").split()]
    tokenized_names = [
        words
        for name in names
        if (words := [word.lower() for word in NAME_WORD_PATTERN.findall(name)])
    ]
    boilerplate_words = {
        word
        for words in tokenized_names
        for word in _find_boilerplate_words(words, tag)
    }

    is_hidden = "hidden" in attrs or "display:none" in style
    if is_hidden or tag in BOILERPLATE_TAGS or role in BOILERPLATE_ROLES:
        mark = BoilerplateMark.TAGGED
    elif boilerplate_words & COMMENT_WORDS:
        mark = BoilerplateMark.REMARKS
    else:
        # Some sites wrap the entire page in a form, so forms only get an overridable mark.
        mark = (
            BoilerplateMark.NAMED
            if boilerplate_words or tag == "form"
            else BoilerplateMark.NONE
        )
    return ElementKind(
        tag,
        ".".join([tag, *("-".join(words) for words in tokenized_names[:1])]),
        mark,
        is_article=tag in ("article", "main")
        or role in ("article", "main")
        or itemprop == "articlebody",
        is_header=not is_hidden
        and boilerplate_words | ({tag} & BOILERPLATE_TAGS) == {"header"}
        and role not in BOILERPLATE_ROLES,
        names_text=any(
            word in CONTENT_WORDS for words in tokenized_names for word in words
        ),
    )


def _find_boilerplate_words(words: list[str], tag: str) -> set[str]:
    """Return the boilerplate keywords in a tokenized class or id, if the name as a whole indicates boilerplate."""
    matches = BOILERPLATE_WORDS.intersection(words)
    if words[0] in MODIFIER_WORDS or (
        matches == {"header"}
        and (tag in HEADING_TAGS or CONTENT_WORDS.intersection(words))
    ):
        return set()
    return (
        matches
        if words[-1] in STRONG_BOILERPLATE_WORDS
        or len(matches) > 1
        or set(words) <= matches | LAYOUT_WORDS
        else set()
    )
