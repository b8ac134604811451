"""Library usage across repositories: popularity, co-occurrence, unused dependencies and native API adoption."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnotnull,
    struct,
    substring_index,
    when,
)

from repocensus.functions import paths, source_code
from repocensus.functions.expressions import collect_sorted_set
from repocensus.functions.source_code import built_in_candidates, call_name
from repocensus.operators.catalog import select_popularity
from repocensus.operators.ordering import descending_sort_key, with_global_rank
from repocensus.operators.skew import join_hot_keys
from repocensus.workspace import materialize

SOURCE_EXTENSIONS = (".js", ".jsx", ".mjs", ".cjs", ".ts", ".tsx", ".mts", ".cts")

# A frequent itemset needs both this minimum manifest count and a support of at least 1 / MIN_SUPPORT_DENOMINATOR.
MIN_ITEMSET_BASKETS = 3
MIN_SUPPORT_DENOMINATOR = 200


def rank_packages(
    declared: DataFrame, catalog: DataFrame, replacements: DataFrame
) -> DataFrame:
    """Rank packages by the number of repositories that declare them; ties share a rank."""
    by_manifest = declared.groupBy("package", "repo", "path").agg(
        expr("bool_or(kind = 'runtime') as runtime"),
        expr("bool_or(kind = 'dev') as dev"),
    )
    by_repo = by_manifest.groupBy("package", "repo").agg(
        expr("bool_or(runtime) as runtime"),
        expr("bool_or(dev) as dev"),
        expr("count(*) as manifests"),
    )
    by_package = (
        join_hot_keys(by_repo, select_popularity(catalog), ["repo"], "left")
        .groupBy("package")
        .agg(
            expr("count(*) as repos"),
            expr("count_if(runtime) as runtime_repos"),
            expr("count_if(dev) as dev_repos"),
            expr("sum(manifests) as manifests"),
            expr("coalesce(sum(stars), 0) as stars"),
        )
    )
    packages = materialize(by_package.join(replacements, "package", "left"))
    ranks = with_global_rank(
        packages.groupBy("repos").count(), descending_sort_key("repos"), weight="count"
    )
    return join_hot_keys(packages, ranks.drop("count"), ["repos"])


def find_frequent_itemsets(
    declared: DataFrame,
    min_baskets: int = MIN_ITEMSET_BASKETS,
    support_denominator: int = MIN_SUPPORT_DENOMINATOR,
) -> DataFrame:
    """Find frequent pairs and triples of runtime packages across manifests ('baskets'), with support and lift.

    Uses Apriori (Agrawal and Srikant, 1994). Only frequent packages are paired, of which there are at most
    ``support_denominator`` times the mean basket size. Identical baskets are counted together, and a triple is only
    generated if all three of its pairs are frequent. Candidates are aggregated map-side before the shuffle.
    """
    items = materialize(
        declared.filter("kind = 'runtime'").select("repo", "path", "package")
    )
    total_baskets = items.select("repo", "path").distinct().count()
    is_frequent = col("baskets") >= max(
        min_baskets, total_baskets / support_denominator
    )
    basket_count = F.sum("copies").alias("baskets")

    frequent_items = (
        items.groupBy("package").agg(count("*").alias("baskets")).filter(is_frequent)
    )
    frequent_items = frequent_items.select(
        "package",
        struct("package", (col("baskets") / total_baskets).alias("support")).alias(
            "item"
        ),
    )
    pruned_baskets = (
        join_hot_keys(items, frequent_items, ["package"])
        .groupBy("repo", "path")
        .agg(collect_sorted_set("item").alias("items"))
    )
    prefixes = materialize(
        pruned_baskets.groupBy("items").agg(count("*").alias("copies"))
    ).selectExpr("copies", "items", "posexplode(items) as (at, first)")
    pairs = prefixes.selectExpr(
        "copies", "first", "explode(slice(items, at + 2, size(items))) as second"
    )
    pairs = materialize(
        pairs.groupBy("first", "second").agg(basket_count).filter(is_frequent)
    )

    prefix_extensions = pairs.groupBy("first").agg(
        collect_list("second").alias("partners")
    )
    triples = (
        join_hot_keys(prefixes, prefix_extensions, ["first"])
        .selectExpr("copies", "first", "array_intersect(items, partners) as items")
        .withColumn("second", explode("items"))
        .transform(
            join_hot_keys,
            prefix_extensions.withColumnRenamed("first", "second"),
            ["second"],
        )
        .withColumn("third", explode(array_intersect("items", "partners")))
        .groupBy("first", "second", "third")
        .agg(basket_count)
        .filter(is_frequent)
    )
    itemsets = pairs.selectExpr("array(first, second) as items", "baskets").union(
        triples.selectExpr("array(first, second, third)", "baskets")
    )
    support = col("baskets") / total_baskets
    expected_support = expr(
        "aggregate(items.support, 1D, (product, factor) -> product * factor)"
    )
    return itemsets.select(
        col("items.package").alias("packages"),
        "baskets",
        support.alias("support"),
        (support / expected_support).alias("lift"),
    )


def _get_stripped_sources(files: DataFrame) -> DataFrame:
    sources = files.filter(
        paths.has_extension(col("path"), SOURCE_EXTENSIONS) & isnotnull("content")
    )
    return sources.select(
        "repo",
        "path",
        source_code.strip_non_code(col("path"), col("content")).alias("code"),
    )


def classify_package_usage(files: DataFrame, declared: DataFrame) -> DataFrame:
    """Classify each package that a repository declares or imports as 'used', 'unused' or 'undeclared'."""
    imported = (
        _get_stripped_sources(files)
        .select(
            "repo", "path", source_code.referenced_packages("code").alias("packages")
        )
        .dropDuplicates(["repo", "path"])
        .selectExpr("repo", "explode(packages) as package", "true as imported")
    )
    references = imported.union(declared.selectExpr("repo", "package", "false"))
    return references.groupBy("repo", "package").agg(
        expr("count_if(imported) as importing_files"),
        expr(
            "if(every(imported), 'undeclared', if(some(imported), 'used', 'unused')) as status"
        ),
    )


def _count_usage_signals(files: DataFrame) -> DataFrame:
    """Return partial counts (``times``) by ``repo``, signal type (``sign``) and ``name``; keys may repeat.

    For 'import' and 'library call', ``name`` is the package. Any other 'call' yields a row per candidate built-in.
    """
    parsed = _get_stripped_sources(files).select(
        "repo",
        "path",
        source_code.referenced_packages("code").alias("imports"),
        source_code.directly_called_packages("code").alias("called_at_once"),
        source_code.package_bindings("code").alias("bindings"),
        source_code.declared_names("code").alias("declared"),
        source_code.callees("code").alias("callees"),
    )
    parsed = materialize(parsed.dropDuplicates(["repo", "path"]))
    symbols = (
        parsed.selectExpr("repo", "path", "inline(bindings)")
        .union(parsed.selectExpr("repo", "path", "explode(declared)", "''"))
        .groupBy("repo", "path", "name")
        .agg(F.max("package").alias("package"))
    )
    calls = (
        parsed.selectExpr("repo", "path", "explode(callees) as callee")
        .groupBy("repo", "path", "callee")
        .count()
    )
    calls = calls.withColumn("name", substring_index("callee", ".", 1)).join(
        symbols, ["repo", "path", "name"], "left"
    )
    is_imported = col("package") != ""
    built_ins = built_in_candidates(col("callee"), isnotnull("package"))
    return (
        calls.select(
            "repo",
            when(is_imported, "library call").otherwise("call").alias("sign"),
            explode(when(is_imported, array("package")).otherwise(built_ins)).alias(
                "name"
            ),
            col("count").alias("times"),
        )
        .union(
            parsed.selectExpr("repo", "'library call'", "explode(called_at_once)", "1")
        )
        .union(parsed.selectExpr("repo", "'import'", "explode(imports)", "1"))
    )


def compute_native_adoption(
    files: DataFrame, declared: DataFrame, replacements: DataFrame
) -> DataFrame:
    """Count calls to each replaceable library and to its native replacement, per repository.

    A library call uses a name that the file imports from the library, as in ``pad(...)`` or ``pad.left(...)``,
    or is made directly on the result of ``require``. Any other call is native if it targets the built-in or one of
    its members (``fetch(...)``, ``Promise.all(...)``) and the file does not shadow that name, or if it calls a
    method with the same name as a built-in method (``text.padStart(...)``). Source files of any size are read.
    """
    signals = _count_usage_signals(files).union(
        declared.selectExpr("repo", "'declaration'", "package", "1")
    )
    signal_lookup = replacements.withColumn(
        "called", call_name("native_api")
    ).selectExpr(
        "package",
        "native_api",
        "stack(4, 'declaration', package, 'import', package, 'library call', package, 'call', called) as (sign, name)",
    )

    def count_signals(signal_type: str) -> Column:
        return F.sum(when(col("sign") == signal_type, col("times")).otherwise(0))

    usage_counts = (
        join_hot_keys(signals, signal_lookup, ["sign", "name"])
        .groupBy("repo", "package", "native_api")
        .agg(
            (count_signals("declaration") > 0).alias("declared"),
            count_signals("import").alias("importing_files"),
            count_signals("library call").alias("library_calls"),
            count_signals("call").alias("native_calls"),
        )
    )
    return usage_counts.selectExpr(
        "*",
        "try_divide(native_calls, native_calls + library_calls) as native_share",
        """case when native_calls > 0 then if(importing_files > 0, 'migrating', 'native')
                when library_calls > 0 then 'library'
                when importing_files > 0 then 'imported only'
                else 'declared only' end as stage""",
    )
