"""A manifest that proves that a document belongs to a dataset, unchanged.

Each document has a hash. Per source, runs of 16 hashes are hashed together
until one is left; the hashes of all sources then give one root in the same way. A
document's witness holds the hashes beside its path to the root: with it, anyone
can recompute the root from the document alone.

Spark deals out aligned blocks of nodes. A task appends the nodes of its block
one by one; whenever a run of siblings is complete, the witnesses below it grow by
one level. The roots of the blocks are appended in the same way, and so on up, so
no task sees more than one block.
"""

from __future__ import annotations

from hashlib import sha256
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelwork.operators.broadcasting import broadcast_if_bounded
from labelwork.operators.ranking import sorted_ids
from labelwork.session import new_run_folder

RUN = 16
BLOCK_LEVELS = 3
BLOCK = RUN ** BLOCK_LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
AUDITED_SHARE = 5
WITNESS = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def document_hash(**changed: Column) -> Column:
    """Hash of a document's fields; a keyword replaces the column of its name."""
    parts = []
    for name in FIELDS:
        value = changed.get(name, F.col(name)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def recompute_root(leaf: Column, witness: Column) -> Column:
    """The root that follows from a leaf and the hashes beside its path."""
    return F.aggregate(witness, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def siblings_hash(witness: Column) -> Column:
    """One hash over all hashes beside the path, from the leaf up."""
    return F.sha2(F.array_join(F.transform(witness, lambda level: F.concat(level["before"], level["after"])), ""), 256)


class GrowingTree:
    """Takes nodes one after another and keeps the witness of each up to date.

    ``open`` holds, for every level, the subtrees whose run of siblings is not
    complete, each with the range of the nodes below it.
    """

    def __init__(self) -> None:
        self.open: list[list[tuple[str, range]]] = [[]]
        self.witnesses: list[list[dict[str, str]]] = []

    def append(self, node: str) -> None:
        self.witnesses.append([])
        self._add(0, node, range(len(self.witnesses) - 1, len(self.witnesses)))

    def _add(self, level: int, digest: str, below: range) -> None:
        if level == len(self.open):
            self.open.append([])
        self.open[level].append((digest, below))
        if len(self.open[level]) == RUN:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        digests = [digest for digest, _ in run]
        for i, (_, below) in enumerate(run):
            siblings = {"before": "".join(digests[:i]), "after": "".join(digests[i + 1:])}
            for node in below:
                self.witnesses[node].append(siblings)
        self._add(level + 1, sha256("".join(digests).encode()).hexdigest(), range(run[0][1].start, run[-1][1].stop))

    def close(self, levels: int | None) -> str:
        """Complete the last runs up to ``levels``, or until one subtree is left, and return its hash."""
        level = 0
        while level != levels:
            if levels is None and len(self.open[level]) == 1 and level == len(self.open) - 1:
                break
            if self.open[level]:
                self._complete(level)
            level += 1
        return self.open[level][0][0]


def _grow(block: pa.Table) -> tuple[pa.Table, GrowingTree, str]:
    """The nodes of a block in order, their tree and its root.

    All blocks of a tree have the same height, unless there is only one.
    """
    block = block.sort_by("place")
    tree = GrowingTree()
    for node in block["node"].to_pylist():
        tree.append(node)
    alone = block["place"][0].as_py() == 0 and block.num_rows < BLOCK
    return block, tree, tree.close(None if alone else BLOCK_LEVELS)


def _block() -> Column:
    return F.floor(F.col("place") / BLOCK).cast("long").alias("block")


def _block_roots(nodes: DataFrame) -> DataFrame:
    """``(tree, place, node)`` of the roots of all blocks of ``nodes``, which has the same columns."""
    def root(block: pa.Table) -> pa.Table:
        ordered, _, digest = _grow(block)
        return pa.table({"tree": ordered["tree"][:1], "place": pa.array([ordered["place"][0].as_py() // BLOCK]), "node": [digest]})

    return nodes.select("tree", "place", "node").groupBy("tree", _block()).applyInArrow(root, "tree long, place long, node string")


def _stored(df: DataFrame, name: str) -> DataFrame:
    folder = new_run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """``nodes``, the roots of their blocks, the roots of the blocks of those, and so on until each tree has one."""
    levels = [nodes]
    while levels[-1].where("place > 0").limit(1).count():
        levels.append(_stored(_block_roots(levels[-1]), "block-roots"))
    return levels


def _hand_down(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``nodes`` with ``witness`` and ``subroot``; ``above`` has both for the root of each block."""
    def extend(block: pa.Table, root: pa.Table) -> pa.Table:
        ordered, tree, _ = _grow(block)
        rest = root["witness"][0].as_py()
        return (ordered.drop_columns(["block"])
                .append_column("witness", pa.array([own + rest for own in tree.witnesses], WITNESS))
                .append_column("subroot", pa.array([root["subroot"][0].as_py()] * ordered.num_rows, pa.string())))

    blocks = nodes.select("*", _block()).groupBy("tree", "block")
    roots = above.select("tree", F.col("place").alias("block"), "witness", "subroot").groupBy("tree", "block")
    schema = T.StructType([*nodes.schema, *above.select("witness", "subroot").schema])
    return blocks.cogroup(roots).applyInArrow(extend, schema)


def seal_documents(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``subroot`` (of the row's source), ``root`` and ``witness``.

    ``leaves`` has ``source``, ``doc_id``, ``leaf`` (a document's hash) and any
    other columns, which stay; columns with the new names are replaced. Within a source the
    order is that of ``doc_id``, null first, and rows with the same id follow
    their hashes. A null source is a source of its own, and the first. An empty
    table gives an empty table.
    """
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "witness")]
    rows = _stored(leaves.select(F.col("leaf").alias("node"), F.struct(*(c for c in kept if c != "leaf")).alias("row")), "leaves")
    rows = sorted_ids(rows.select("*", "row.source", "row.doc_id"), ["source", "doc_id", "node"], "id")
    sources = _stored(rows.groupBy(F.col("source").alias("name")).agg(F.min("id").alias("first")), "sources")
    sources = _stored(sorted_ids(sources, ["first"], "tree"), "sources")
    rows = rows.join(broadcast_if_bounded(sources, sources.count()), F.col("source").eqNullSafe(F.col("name")))
    nodes = _stored(rows.select("tree", (F.col("id") - F.col("first")).alias("place"), "node", "row"), "nodes")

    levels = _levels(nodes)
    subroots = levels.pop().select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), "node")
    upper = _levels(subroots)
    top = upper.pop()
    root = top.first()
    known = top.select("tree", "place", F.array().cast("array<struct<before: string, after: string>>").alias("witness"),
                       F.lit("").alias("subroot"))
    for below in reversed(upper):
        known = _hand_down(below, known)
    known = subroots.join(known.select("place", "witness"), "place").select(
        F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "witness", F.col("node").alias("subroot"))
    for below in reversed(levels):
        known = _hand_down(below, _stored(known, "witnesses"))
    if not levels:  # every source has one document
        known = nodes.join(known, ["tree", "place"])
    return known.select(*((F.col("node") if c == "leaf" else F.col("row")[c]).alias(c) for c in kept),
                        "subroot", F.lit(root and root["node"]).cast("string").alias("root"), "witness")


def audited_documents(spark: SparkSession, root: str) -> DataFrame:
    """Manifest of ``documents``, and a trial of it: a fifth of the texts is put in lower case and must be found out.

    ``folded_root`` is what follows from the document as presented and its witness; ``verified`` says if that is the root.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % AUDITED_SHARE == 0
    lower = document_hash(text=F.translate("text", ascii_uppercase, ascii_lowercase))
    leaves = docs.select("source", "doc_id", document_hash().alias("leaf"), F.when(changed, lower).alias("presented"))
    sealed = seal_documents(leaves).select(
        "doc_id", "leaf", "subroot", "root", siblings_hash(F.col("witness")).alias("proof_sha256"),
        recompute_root(F.coalesce("presented", "leaf"), F.col("witness")).alias("folded_root"))
    return sealed.withColumn("verified", F.col("folded_root") == F.col("root"))
