"""Cluster related copies and resolve title aliases to a canonical name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noticemart.functions import null_as_false
from noticemart.functions.domain import is_infringing, is_removed, normalized_title_name
from noticemart.functions.numbers import total
from noticemart.functions.text import normalize_name
from noticemart.operators.graphs import connected_components, resolve_roots
from noticemart.operators.joins import per_key, zero_fill
from noticemart.operators.reshape import union_by_name
from noticemart.plans.dimensions import select_title_columns
from noticemart.plans.scope import filter_by_tenants
from noticemart.session import materialize
from noticemart.settings import Settings
from noticemart.sources.tables import SourceTables


def cluster_matches(sources: SourceTables, settings: Settings) -> DataFrame:
    """Assign each match to a cluster: a connected component of its tenant's matches, linked by shared attributes.

    The attributes are file set, clip key within a site, and linking page. The cluster id is the minimum match id.
    """
    matches = filter_by_tenants(sources.matched_videos, settings).withColumnRenamed(
        "id", "match_id"
    )
    components = connected_components(
        _build_shared_attribute_edges(matches, sources.link_urls)
    ).withColumnRenamed("node", "match_id")
    online = (
        null_as_false(is_infringing() & ~is_removed()).cast("bigint").alias("online")
    )
    members = materialize(
        matches.select("match_id", "company_id", online).join(
            components, "match_id", "left"
        )
    )
    # Most matches are singletons, so they skip the join that adds cluster statistics.
    is_singleton = F.col("component").isNull()
    cluster_stats = per_key(
        members.where(~is_singleton),
        ["component"],
        F.min("match_id").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        total("online").alias("still_online"),
    )
    singletons = members.where(is_singleton).withColumns(
        {
            "cluster_id": F.col("match_id"),
            "cluster_size": F.lit(1),
            "still_online": F.col("online"),
        }
    )
    clustered = members.join(cluster_stats, "component").unionByName(singletons)
    return clustered.select(
        "match_id", "company_id", "cluster_id", "cluster_size", "still_online"
    )


def resolve_title_aliases(sources: SourceTables, settings: Settings) -> DataFrame:
    """Resolve each title's alias chain to a `canonical` name, and sum infringements over all titles with that name.

    A name with several aliases uses the lexicographically smallest. A cycle resolves to its smallest name.
    """
    title_names = select_title_columns(
        filter_by_tenants(sources.titles, settings),
        "company_id",
        name=normalized_title_name(),
        alias=normalize_name("map_title"),
    )
    alias_names = title_names.select(
        "company_id", F.col("alias").alias("name")
    ).dropna()
    aliases = (
        union_by_name([title_names, alias_names])
        .groupBy("company_id", "name")
        .agg(F.min("alias").alias("alias"))
    )
    node = F.struct("company_id", "name")
    target = F.struct("company_id", F.coalesce("alias", "name").alias("name"))
    roots = resolve_roots(aliases.select(node.alias("node"), target.alias("target")))
    canonical_names = roots.select("node.*", F.col("root.name").alias("canonical"))
    infringing_counts = (
        sources.matched_videos.where(is_infringing())
        .groupBy("title_id")
        .agg(F.count("*").alias("own_infringing"))
    )
    titles = materialize(
        zero_fill(
            title_names.join(canonical_names, ["company_id", "name"]),
            infringing_counts,
            ["title_id"],
        )
    )
    family_keys = ["company_id", "canonical"]
    family_totals = per_key(
        titles,
        family_keys,
        F.count("*").alias("family_titles"),
        total("own_infringing").alias("family_infringing"),
    )
    return titles.join(family_totals, family_keys).select(
        "title_id", *family_keys, "own_infringing", "family_titles", "family_infringing"
    )


def _build_shared_attribute_edges(
    matches: DataFrame, link_urls: DataFrame
) -> DataFrame:
    """Link each match to the minimum match id sharing an attribute: one edge per match and attribute, not per pair."""
    links = link_urls.where(F.col("link_url") != "").join(
        matches, ["match_id", "company_id"], "left_semi"
    )

    def select_attribute(df: DataFrame, kind: str, number, text) -> DataFrame:
        return df.select(
            "match_id",
            "company_id",
            F.lit(kind).alias("kind"),
            number.alias("number"),
            text.alias("text"),
        )

    attributes = union_by_name(
        [
            select_attribute(
                matches.where(F.col("file_id") > 0),
                "files",
                F.col("file_id"),
                F.lit(""),
            ),
            select_attribute(
                matches.where(F.col("key_id") != "").dropna(subset="site_id"),
                "clip",
                F.col("site_id"),
                F.lower("key_id"),
            ),
            select_attribute(links, "page", F.lit(0), F.col("link_url")),
        ]
    )
    attribute_keys = ["company_id", "kind", "number", "text"]
    shared_attributes = per_key(
        attributes,
        attribute_keys,
        F.min("match_id").alias("b"),
        F.max("match_id").alias("last"),
    ).where(F.col("b") < F.col("last"))
    return attributes.join(shared_attributes, attribute_keys).select(
        F.col("match_id").alias("a"), "b"
    )
