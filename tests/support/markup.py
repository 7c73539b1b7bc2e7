"""Helpers for rendering synthetic HTML pages that match the guide and map sites' markup."""

from html import escape


def archive(*hrefs: str) -> str:
    return "".join(
        f'<div class="c-compact-river__entry"><a href="{href}">Read</a></div>'
        for href in hrefs
    )


def render_contact(icon: str, body: str) -> str:
    return f'<div class="info"><div class="info-icon"><svg><use xlink:href="{icon}"/></svg></div>{body}</div>'


def card(
    name: str | None,
    address: str | None,
    *,
    link="href='/map'",
    prose=None,
    contacts="",
    venue_id=None,
) -> str:
    venue_id_attr = "" if venue_id is None else f' data-venue-id="{venue_id}"'
    heading = "" if name is None else f"<h1>\n {escape(name)} </h1>"
    description = (
        "" if prose is None else f'<div class="c-entry-content venu-card">{prose}</div>'
    )
    address_html = (
        ""
        if address is None
        else f'<div class="c-mapstack__address"><a {link}>{escape(address)}</a></div>'
    )
    return (
        f'<section class="c-mapstack__card"><div class="c-mapstack__card-hed"{venue_id_attr}>{heading}</div>'
        f'{description}<div class="c-mapstack__info">{address_html}{contacts}</div></section>'
    )


def option(label: str, classes: str = "iNvpkb", extra_html: str = "") -> str:
    return f'<div class="{classes}">{extra_html}<span aria-label="{escape(label)}">*</span></div>'


def render_section(title: str | None, *options: str) -> str:
    heading = "" if title is None else f'<h2 class="iL3Qke">{title}</h2>'
    return f'<div class="iP2t7d">{heading}{"".join(options)}</div>'


def place(rating: str, *sections: str, header: str = "") -> str:
    return f'<div class="F7nice">{rating}</div>{header}<div class="m6QErb" role="region">{"".join(sections)}</div>'
