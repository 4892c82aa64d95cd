"""The stores, described as data: ID rule, request template, URL column.

Routing, request building, enrichment and harmonisation all read this table;
no store has code of its own. Rules are case-insensitive searches, anchored
only where written, over ASCII letters and digits.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Store:
    name: str
    # Case-insensitive search pattern; None for a store that is never routed to.
    rule: str | None
    # A second pattern that vetoes the match when it also matches.
    veto: str | None = None
    # Request URL template with ``{id}`` replaced by the routed ID (unescaped).
    template: str | None = None
    # 'page' (HTML store page) or 'lookup' (JSON endpoint).
    kind: str | None = None
    # Candidate developer-URL columns; the first that exists in the result is used.
    url_columns: tuple[str, ...] = ("appstore_developer_url",)
    # Retry limit of the fetcher for this store.
    max_attempts: int = 3


# Store rules in evaluation order, with their request templates. The hosts are
# stand-ins for the real store hosts.
STORES: tuple[Store, ...] = (
    Store("microsoft", r"^9[a-z0-9]{8,15}$",
          template="https://apps.winstore.example/detail/{id}", kind="page"),
    Store("amazon", r"^(/dp/)?[a-z0-9]{10}$", veto=r"[0-9]{10}$",
          template="https://shop.example/dp/{id}", kind="page",
          url_columns=("appstore_developer_url", "privacyPolicyUrl")),
    Store("apple", r"[0-9]{6}",
          template="https://itunes.lookup.example/lookup?bundleId={id}", kind="lookup",
          url_columns=("sellerUrl",), max_attempts=1),
    Store("android", r"[a-z][0-9_]*[.][a-z]",
          template="https://play.apps.example/store/apps/details?id={id}", kind="page"),
    Store("zeasn", r"^[0-9]{8}$",
          template="https://smarttv.example/app/{id}", kind="page"),
    Store("roku", r"^[0-9]+$"),
    Store("samsung", r"^g[0-9]+$",
          template="https://tvapps.example/app/{id}", kind="page"),
    Store("lg", r"^[0-9]+$", url_columns=("developer_url",)),
    Store("playstation", r"/product/[a-z0-9_-]", url_columns=()),
    Store("galaxy", r"[a-z][0-9_]*[.][a-z]",
          template="https://galaxy.apps.example/api/detail?appId={id}", kind="lookup",
          url_columns=("site",)),
    Store("vizio", r"^vizio[.][a-z0-9][a-z0-9.+-]*$", url_columns=("data_developer_url",)),
)

BY_NAME: dict[str, Store] = {s.name: s for s in STORES}

# Stores enriched from captured responses, and those answered by local catalogs.
FETCHED_STORES = tuple(s.name for s in STORES if s.template)
CATALOG_STORES = ("roku", "lg", "vizio")

# Stand-in host for the second-stage apple store page requests.
APPLE_PAGE_TEMPLATE = "https://apps.catalog.example/app/id{id}"

# Key columns a catalog lookup compares, per catalog store.
CATALOG_KEYS = {
    "roku": ["appstore_bundle_id"],
    "lg": ["appId"],
    "vizio": ["data-app-id", "data-bundle-id"],
}


def store(name: str) -> Store:
    return BY_NAME[name]
