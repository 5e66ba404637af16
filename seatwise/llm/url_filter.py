"""Allows or blocks pages by their URLs: by given rules, and where none fits, by learned path templates.

Pages that a rule decides are the examples. The paths of each host form a tree,
which is made smaller level by level:

* segments that vary from page to page (numbers, names) become the wildcard ``*``;
* branches whose blocked share can't be told from that of their parent are merged into ``+``.

What remains are templates such as ``/en/*``. A template is rejected if the blocked
share of its examples is high enough. Where it has few of them, paths of the same form
on other hosts count too, then its host and last all pages. So what is bad on many
hosts is also rejected on one without examples.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.llm.tables import stored

#: Verdict and rule; a rule is a host, which stands for its subdomains too, and the beginning of a path.
Rule = tuple[str, str]

#: Levels of the tree. Deeper segments are told apart by their form alone and count as one more level.
DEPTH = 3
#: Numbers, also with a file ending, are always variable.
NUMBERED = r"^[0-9]+([.][A-Za-z]+)?$"
#: Another segment is variable if its parent has at least so many branches and it has a smaller share of the pages than this.
BRANCHES, SHARE = 8, 0.1
#: Standard errors by which a branch must differ from its parent to stay on its own.
DIFFERENT = 2.0
#: Examples that a wider share counts for in a narrower one, and the share from which a template is rejected.
SMOOTHING, REJECTED = 4.0, 0.7


def with_url_parts(pages: DataFrame, url_column: str = "url") -> DataFrame:
    """Adds host (A-Z lower-cased) and path; both are empty for null and for what has no ``://``."""
    at = F.instr(F.col(url_column), "://")
    rest = F.when(at > 0, F.expr(f"substring(`{url_column}`, instr(`{url_column}`, '://') + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return pages.withColumns({"host": host, "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)})


def matching_rule(rules: Sequence[Rule]) -> Column:
    """The longest rule that fits ``host`` and ``path`` as a struct (verdict, rule), or null."""
    found = F.lit(None).cast("struct<verdict: string, rule: string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        host, _, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(f"/{path}")
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def _sums(prefix: str = "") -> list[Column]:
    return [F.sum(c).alias(prefix + c) for c in ("n", "blocked", "known")]


def path_templates(paths: DataFrame) -> DataFrame:
    """Learns templates from (host, segments, n, blocked, known) rows; returns host, segments, template and purity."""
    leaves = paths.withColumns({"template": F.lit(""), "form": F.lit("")})
    for level in range(DEPTH + 1):
        segment = F.coalesce(F.get("segments", F.lit(level)), F.lit(""))
        leaves = leaves.withColumn("segment", segment)
        key = ["host", "template"]
        children = leaves.groupBy(*key, "segment").agg(*_sums())
        parents = children.groupBy(*key).agg(F.count("*").alias("branches"), *_sums("all_"))
        p = F.col("all_blocked") / F.greatest("all_known", F.lit(1))
        error = F.sqrt(p * (1 - p) / F.greatest("known", F.lit(1)))
        variable = F.col("segment").rlike(NUMBERED) | ((F.col("branches") >= BRANCHES) & (F.col("n") < SHARE * F.col("all_n")))
        alike = (F.col("known") > 0) & (F.abs(F.col("blocked") / F.greatest("known", F.lit(1)) - p) <= DIFFERENT * error)
        name = F.when(F.col("segment") == "", None).when(variable, "*").when(alike, "+").otherwise(F.col("segment"))
        plain = F.when(F.col("segment") != "", F.when(variable, "*").otherwise(F.col("segment")))  # merged branches mean something on their host only
        named = children.join(parents, key).select(*key, "segment", name.alias("name"), plain.alias("plain"))
        leaves = leaves.join(named, [*key, "segment"]).withColumns({"template": F.concat_ws("/", "template", "name"), "form": F.concat_ws("/", "form", "plain")}).drop("name", "plain", "segment")
        leaves = stored(leaves, "path_templates")
    everywhere = leaves.agg(F.sum("blocked").alias("b"), F.sum("known").alias("k")).first()
    overall = (everywhere["b"] or 0) / max(1, everywhere["k"] or 0)
    def smoothed(prior: Column, prefix: str = "") -> Column:
        return (F.col(f"{prefix}blocked") + SMOOTHING * prior) / (F.col(f"{prefix}known") + SMOOTHING)

    hosts = leaves.groupBy("host").agg(*_sums("host_"))
    forms = leaves.groupBy("form").agg(*_sums("form_"))
    templates = leaves.groupBy("host", "template").agg(*_sums(), F.min("form").alias("form"))
    judged = templates.join(hosts, "host").join(forms, "form")
    judged = judged.select("host", "template", smoothed(smoothed(smoothed(F.lit(overall), "host_"), "form_")).alias("purity"))
    return leaves.select("host", "segments", "template").join(judged, ["host", "template"])


def judge_urls(pages: DataFrame, rules: Sequence[Rule], id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Judges every page. Columns: the id, host, path, rule (null if none fits), template, purity and verdict (``allow`` or ``block``).

    Template and purity are null where a rule decides. Other columns are ignored, and
    each row is judged by its own URL, also where ids repeat.
    """
    deeper = F.expr(f"slice(parts, {DEPTH + 1}, greatest(size(parts) - {DEPTH}, 0))")
    tail = F.array_join(F.transform(deeper, lambda x: F.when(x.rlike(NUMBERED), "*").otherwise(x)), "/")
    parts = F.filter(F.split("path", "/"), lambda x: x != "")
    ruled = with_url_parts(pages.select(F.col(id_column).alias("id"), F.col(url_column).cast("string").alias("url")), "url").withColumn("found", matching_rule(rules))
    ruled = ruled.withColumn("parts", parts).withColumn("segments", F.when(F.size("parts") > DEPTH, F.concat(F.slice("parts", 1, DEPTH), F.array(tail))).otherwise(F.col("parts")))
    ruled = stored(ruled.select("id", "host", "path", "segments", "found"), "ruled_pages")
    examples = [F.count("*").alias("n"), F.count_if(F.col("found.verdict") == "block").alias("blocked"), F.count("found").alias("known")]
    learned = path_templates(ruled.groupBy("host", "segments").agg(*examples))
    decided = ruled.where("found is not null").select("id", "host", "path", "found.rule", F.lit(None).cast("string").alias("template"), F.lit(None).cast("double").alias("purity"), "found.verdict")
    verdict = F.when(F.col("purity") >= REJECTED, "block").otherwise("allow")
    rest = ruled.where("found is null").join(learned, ["host", "segments"]).select("id", "host", "path", F.lit(None).cast("string").alias("rule"), "template", "purity", verdict.alias("verdict"))
    return decided.unionByName(rest).withColumnRenamed("id", id_column)
