"""URL columns: the compared form, host, validity and relative-link resolution.

All are built-in expressions. Spark's ``parse_url`` is avoided because it fails on malformed
URLs under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCHEME = r"[A-Za-z][A-Za-z0-9+.\-]*"
# scheme '://' authority rest
_ABSOLUTE = rf"(?s)^({_SCHEME})://([^/?#]*)(.*)$"
_HAS_SCHEME = rf"^{_SCHEME}:"
# authority = [userinfo '@'] host [':' port]; an IPv6 host sits in brackets
_HOST = r"^(\[[^\]]*\]|[^:]*)"
_PORT = r"^(?:\[[^\]]*\]|[^:]*)(.*)$"

# A valid absolute link: http, https or ftp in any case, '://', an IPv4 address or a
# dotted domain of letters, digits and hyphens ending in a label of two or more letters,
# an optional numeric port, then nothing or a path, query or fragment; no white space.
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
VALID_LINK = (
    r"^(?:[Hh][Tt][Tt][Pp][Ss]?|[Ff][Tt][Pp])://"
    rf"(?:{_OCTET}(?:\.{_OCTET}){{3}}|(?:[A-Za-z0-9-]+\.)+[A-Za-z]{{2,}})"
    r"(?::[0-9]+)?(?:[/?#][^ \t\n\x0B\f\r]*)?\z"
)


def _parts(url: Column):
    scheme = F.regexp_extract(url, _ABSOLUTE, 1)
    authority = F.regexp_extract(url, _ABSOLUTE, 2)
    rest = F.regexp_extract(url, _ABSOLUTE, 3)
    userinfo = F.regexp_extract(authority, r"^(.*@)", 1)
    hostport = F.regexp_replace(authority, r"^.*@", "")
    host = F.regexp_extract(hostport, _HOST, 1)
    port = F.regexp_extract(hostport, _PORT, 1)
    return scheme, userinfo, host, port, rest


def canonical_url(url: Column) -> Column:
    """The form in which URLs are compared.

    Scheme and host are lower-cased and a default port (80 for http, 443 for https) is
    dropped; user info, path, query and fragment stay as written. A string that is not an
    absolute ``scheme://`` URL is returned unchanged.
    """
    scheme, userinfo, host, port, rest = _parts(url)
    s = F.lower(scheme)
    default_port = ((s == "http") & (port == ":80")) | ((s == "https") & (port == ":443"))
    port_kept = F.when(default_port, F.lit("")).otherwise(port)
    return F.when(
        url.rlike(_ABSOLUTE), F.concat(s, F.lit("://"), userinfo, F.lower(host), port_kept, rest)
    ).otherwise(url)


def url_host(url: Column) -> Column:
    """Host of a URL as written, without user info or port.

    ``''`` when the scheme has no authority (``mailto:x``); null when the string has no
    scheme at all (a relative link).
    """
    _, _, host, _, _ = _parts(url)
    return (
        F.when(url.rlike(_ABSOLUTE), host)
        .when(url.rlike(_HAS_SCHEME), F.lit(""))
        .otherwise(F.lit(None).cast("string"))
    )


def is_valid_link(url: Column) -> Column:
    """True when the link is a valid absolute web or ftp URL (see ``VALID_LINK``)."""
    return F.coalesce(url.rlike(VALID_LINK), F.lit(False))


def valid_links(urls: Column) -> Column:
    """Keep the valid absolute links of an array column, in order, repeats kept."""
    return F.filter(urls, lambda u: u.rlike(VALID_LINK))


# A reference without scheme: '//' authority, path, '?' query, '#' fragment; all may be absent.
_REFERENCE = r"(?s)^(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?$"


def _without_dots(path: Column) -> Column:
    """A path that starts with '/', with its '.' and '..' segments resolved."""
    segments = F.split(F.substr(path, F.lit(2)), "/", -1)
    kept = F.aggregate(
        segments,
        F.array().cast("array<string>"),
        lambda done, x: F.when(x == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
        .when(x == ".", done)
        .otherwise(F.concat(done, F.array(x))),
    )
    folder = F.element_at(segments, -1).isin(".", "..")
    return F.concat(F.lit("/"), F.array_join(kept, "/"), F.when(folder & (F.size(kept) > 0), F.lit("/")).otherwise(F.lit("")))


def resolve(base: Column, ref: Column) -> Column:
    """Resolve a link against its page URL by RFC 3986 reference resolution.

    Links with their own scheme are kept as written, and so are all links of a page whose own URL
    is not an absolute ``scheme://`` one. Case, empty queries and empty fragments stay.
    """
    scheme, authority, rest = (F.regexp_extract(base, _ABSOLUTE, k) for k in (1, 2, 3))
    base_path, base_query = (F.regexp_extract(rest, _REFERENCE, k) for k in (2, 3))
    ref_authority, path, query, fragment = (F.regexp_extract(ref, _REFERENCE, k) for k in (1, 2, 3, 4))
    folder = F.when(base_path == "", F.lit("/")).otherwise(F.regexp_extract(base_path, r"(?s)^(.*/)", 1))
    own_authority = ref_authority != ""
    target = (
        F.when(path.startswith("/"), _without_dots(path))
        .when(own_authority, path)
        .when(path == "", base_path)
        .otherwise(_without_dots(F.concat(folder, path)))
    )
    kept_query = F.when((path == "") & (query == "") & ~own_authority, base_query).otherwise(query)
    host = F.when(own_authority, ref_authority).otherwise(F.concat(F.lit("//"), authority))
    return F.when(ref.rlike(_HAS_SCHEME) | ~base.rlike(_ABSOLUTE), ref).otherwise(
        F.concat(scheme, F.lit(":"), host, target, kept_query, fragment)
    )


def resolved_links(base: Column, refs: Column) -> Column:
    """The valid absolute links of an array column after resolving its non-empty entries
    against the page URL ``base``, in order, repeats kept."""
    return valid_links(F.transform(F.filter(refs, lambda ref: ref != ""), lambda ref: resolve(base, ref)))
