"""Client attributes derived from the host, user agent and referer."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

NONE = "(none)"
OTHER = "(other)"


def is_blank(text: Column) -> Column:
    """Return whether a field is null, empty or ``-``, which servers log for a missing value."""
    return text.isNull() | text.isin("", "-")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.length(text) == F.octet_length(text)
    slow_path = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(slow_path)


def referer_site(referer: Column) -> Column:
    """Extract the referer hostname without ``www.``; `NONE` if blank, `OTHER` if unrecognized."""
    hostname = F.regexp_extract(
        ascii_lower(referer), r"\Ahttps?://(?:www\.)?([^/:?#]*)", 1
    )
    return (
        F.when(is_blank(referer), NONE).when(hostname == "", OTHER).otherwise(hostname)
    )


def agent_family(useragent: Column) -> Column:
    """Extract the user agent's leading product name in lowercase, or `NONE` if blank."""
    product = F.substring_index(F.substring_index(F.trim(useragent), "/", 1), " ", 1)
    return F.when(is_blank(product), NONE).otherwise(ascii_lower(product))


def device_kind(useragent: Column) -> Column:
    """Classify a user agent as ``bot``, ``tablet``, ``mobile``, ``desktop`` or ``other``."""
    normalized = ascii_lower(useragent)
    device_type = F.when(
        normalized.contains("bot") | normalized.contains("crawler"), "bot"
    )
    for device in ("tablet", "mobile", "desktop"):
        device_type = device_type.when(normalized.contains(device), device)
    return device_type.otherwise("other")


def client_network(host: Column) -> Column:
    """Return the /16 network of an IPv4 address or the /32 network of an IPv6 address."""
    ipv4 = F.concat(F.substring_index(host, ".", 2), F.lit(".0.0/16"))
    ipv6 = F.concat(F.lower(F.substring_index(host, ":", 2)), F.lit("::/32"))
    return (
        F.when(is_blank(host), NONE)
        .when(host.rlike(r"\A\d{1,3}(?:\.\d{1,3}){3}\z"), ipv4)
        .when(host.rlike(r"\A(?:\p{XDigit}{1,4}:){2}"), ipv6)
        .otherwise(OTHER)
    )
