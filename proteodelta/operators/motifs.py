"""Sequence-motif scanning and enrichment.

Each gene's cleaned sequence is scanned once for every catalog motif with
Spark's regular-expression functions (leftmost, non-overlapping, greedy
matches). The scan yields one array of per-motif results per gene, from which
the long table (gene, motif) and the wide per-gene table are both cut without
a pivot shuffle. Match positions come from the lengths of the text between
matches (``split``) and of the matches themselves (``regexp_extract_all``).

Enrichment compares a study's significant genes (foreground) with its other
measured genes (background), by a simple heuristic score on match totals
(kept so results stay comparable with earlier reports; it is not a valid
statistic) and by a one-sided Fisher test on genes carrying the motif.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proteodelta.functions.genes import clean_symbol, clean_symbols
from proteodelta.functions.numeric import neg_log10
from proteodelta.functions.stats import hypergeom_two_sided, hypergeom_upper_tail
from proteodelta.operators.fdr import bh_adjust

# Motif catalog: name, regular expression, functional role. The patterns are
# the behaviour; KAc's [A-V] is a letter range (any residue but W and Y).
CATALOG = (
    ("PKA", "[RS][KR][T][S]", "Kinase site"),
    ("PKC", "[KR][ST]", "Kinase site"),
    ("CDK", "[ST]P[KR]", "Kinase site"),
    ("MAPK", "P[TS]P", "Kinase site"),
    ("CK1", "[ST][ST][ST]", "Kinase site"),
    ("ATM/ATR", "SQ[TQ]", "Kinase site"),
    ("DUB", "G[GST][GST]", "Ubiquitination"),
    ("UBA", "LAL", "Ubiquitination"),
    ("SUMO", "[VIL][K][DE]", "SUMOylation"),
    ("KAc", "K[A-V]", "Acetylation"),
    ("SH3", "[RK]{2,3}[PL][AP]", "Structural"),
    ("SH2", "Y[ED]", "Structural"),
    ("WW", "PP[PY]", "Structural"),
)

STANDARD_RESIDUES = "ACDEFGHIKLMNPQRSTVWY"
GROUP_FOREGROUND = "foreground"
GROUP_BACKGROUND = "background"


def column_prefix(motif: str) -> str:
    """Wide-table prefix of a motif: lower case with '/' as '_'."""
    return motif.lower().replace("/", "_")


def clean_sequence(col: Column) -> Column:
    """Remove all white space, upper-case, drop trailing '*'; empty becomes NULL."""
    return F.nullif(F.rtrim(F.upper(F.regexp_replace(col, r"\s+", "")), F.lit("*")), F.lit(""))


def gene_sequences(proteins: DataFrame) -> DataFrame:
    """One cleaned sequence per gene symbol: the longest, ties to the least protein_id."""
    rows = proteins.select(
        clean_symbol(F.col("gene")).alias("gene"), "protein_id", clean_sequence(F.col("sequence")).alias("sequence")
    ).where(F.col("gene").isNotNull() & (F.col("gene") != ""))
    # Rows without a sequence are left out here, as a filter would clean every sequence once more.
    row = F.when(F.col("sequence").isNotNull(), F.struct((-F.length("sequence")).alias("neg_len"), "protein_id", "sequence"))
    best = rows.groupBy("gene").agg(F.min(row).alias("b"))
    return best.where(F.col("b").isNotNull()).select(
        "gene", F.col("b.protein_id").alias("protein_id"), F.col("b.sequence").alias("sequence"),
        F.length("b.sequence").alias("length"),
    )


def sequence_quality(proteins: DataFrame) -> DataFrame:
    """Per protein: missing, lower case, white space, stop characters and non-standard residues."""
    seq = F.col("sequence")
    cleaned = clean_sequence(seq)
    return proteins.select(
        "protein_id",
        cleaned.isNull().alias("missing"),
        F.coalesce(seq.rlike("[a-z]"), F.lit(False)).alias("lower_case"),
        F.coalesce(seq.rlike(r"\s"), F.lit(False)).alias("white_space"),
        F.coalesce(F.instr(seq, "*") > 0, F.lit(False)).alias("stop"),
        F.coalesce(F.length(F.regexp_replace(cleaned, f"[{STANDARD_RESIDUES}]", "")), F.lit(0)).cast("long").alias("nonstandard"),
        F.coalesce(F.length(cleaned), F.lit(0)).cast("int").alias("clean_length"),
    )


def _positions(gaps: Column, matches: Column) -> Column:
    """0-based starts of ``matches`` in a sequence that has the texts ``gaps`` between them."""
    steps = F.zip_with(F.slice(gaps, 1, F.size(matches)), matches, lambda g, m: F.struct(F.length(g).alias("g"), F.length(m).alias("m")))
    walked = F.aggregate(
        steps,
        F.struct(F.array().cast("array<int>").alias("pos"), F.lit(0).alias("at")),
        lambda acc, s: F.struct(
            F.array_append(acc["pos"], acc["at"] + s["g"]).alias("pos"), (acc["at"] + s["g"] + s["m"]).alias("at")
        ),
        lambda acc: acc["pos"],
    )
    return F.when(F.size(matches) > 0, walked).otherwise(F.array().cast("array<int>"))


def scan(sequences: DataFrame, catalog=CATALOG, with_positions: bool = False) -> DataFrame:
    """(gene, length, motifs) with one struct per catalog motif: hits, density[, positions]."""
    seq, length = F.col("sequence"), F.col("length")
    # What the searches find is a column of its own, so that no sequence is searched again for each use of it.
    found = []
    for _name, pattern, _role in catalog:
        if with_positions:
            found.append(F.struct(F.split(seq, pattern, -1).alias("gaps"), F.regexp_extract_all(seq, F.lit(pattern), 0).alias("matches")))
        else:
            found.append(F.regexp_count(seq, F.lit(pattern)))
    structs = []
    for i, (name, _pattern, _role) in enumerate(catalog):
        own = F.col("_found")[i]
        hits = (F.size(own["matches"]) if with_positions else own).cast("long")
        fields = [F.lit(name).alias("motif"), hits.alias("hits"), (hits / length * 1000.0).alias("density")]
        if with_positions:
            fields.append(_positions(own["gaps"], own["matches"]).alias("positions"))
        structs.append(F.struct(*fields))
    return sequences.select("gene", "length", F.array(*found).alias("_found")).select("gene", "length", F.array(*structs).alias("motifs"))


def motif_hits(sequences: DataFrame, catalog=CATALOG) -> DataFrame:
    """(gene, motif, length, hits, density), 13 rows per gene, zeros included."""
    return scan(sequences, catalog).select("gene", "length", F.inline("motifs")).select(
        "gene", "motif", "length", "hits", "density"
    )


def motif_positions(sequences: DataFrame, catalog=CATALOG) -> DataFrame:
    """(gene, motif, positions) for every motif with at least one match."""
    long = scan(sequences, catalog, with_positions=True).select("gene", F.inline("motifs"))
    return long.where(F.col("hits") > 0).select("gene", "motif", "positions")


def _catalog_lookup(motif: Column, index: int, catalog=CATALOG) -> Column:
    expr = None
    for entry in catalog:
        expr = F.when(motif == entry[0], F.lit(entry[index])) if expr is None else expr.when(motif == entry[0], F.lit(entry[index]))
    return expr


def motif_annotations(hits: DataFrame, catalog=CATALOG) -> DataFrame:
    """Attach the catalog pattern and functional role to per-gene motif rows."""
    return hits.select(
        "gene", "motif", _catalog_lookup(F.col("motif"), 1, catalog).alias("pattern"),
        _catalog_lookup(F.col("motif"), 2, catalog).alias("role"), "hits",
    )


def motif_groups(sig_gene_list: DataFrame, current: DataFrame, sequences: DataFrame, min_length: int = 2) -> DataFrame:
    """(study_id, gene, grp): significant genes with a sequence, and the study's other measured ones."""
    with_seq = sequences.select("gene")
    fg = (
        sig_gene_list.where(F.length("gene") >= min_length)
        .join(with_seq, "gene", "left_semi")
        .select("study_id", "gene")
    )
    measured = (
        current.select("study_id", F.explode(clean_symbols(F.col("gene"))).alias("gene"))
        .where(F.length("gene") >= min_length)
        .distinct()
        .join(with_seq, "gene", "left_semi")
    )
    bg = measured.join(fg, ["study_id", "gene"], "left_anti")
    return fg.withColumn("grp", F.lit(GROUP_FOREGROUND)).unionByName(bg.withColumn("grp", F.lit(GROUP_BACKGROUND)))


def motif_matrix(groups: DataFrame, sequences: DataFrame, catalog=CATALOG) -> DataFrame:
    """Wide table per study and foreground gene: count, density and ';'-joined positions per motif."""
    fg = groups.where(F.col("grp") == GROUP_FOREGROUND).select("study_id", "gene")
    scanned = scan(sequences.join(fg.select("gene").distinct(), "gene", "left_semi"), catalog, with_positions=True)
    cols = []
    for i, (name, _pattern, _role) in enumerate(catalog):
        prefix = column_prefix(name)
        m = F.col("motifs")[i]
        cols += [
            m["hits"].alias(f"{prefix}_count"),
            m["density"].alias(f"{prefix}_density"),
            F.array_join(F.transform(m["positions"], lambda p: p.cast("string")), ";").alias(f"{prefix}_positions"),
        ]
    return fg.join(scanned, "gene").select("study_id", "gene", "length", *cols)


def motif_totals(groups: DataFrame, scanned: DataFrame, catalog=CATALOG) -> DataFrame:
    """Per study and motif: total hits, gene counts and mean densities in both groups.

    ``scanned`` has one row per gene, as from :func:`scan`. Genes are summed up with all
    motifs side by side; only the sums are then cut into a row for each motif.
    """
    fields = [(i, what) for i in range(len(catalog)) for what in ("hits", "density")]
    wide = scanned.select("gene", *[F.col("motifs")[i][what].alias(f"{what}{i}") for i, what in fields])
    sums = groups.join(wide, "gene").groupBy("study_id", "grp").agg(
        F.count(F.lit(1)).alias("genes"), *[F.sum(f"{what}{i}").alias(f"{what}{i}") for i, what in fields]
    )
    motifs = [
        F.struct(F.lit(name).alias("motif"), F.col(f"hits{i}").alias("hits"), F.col(f"density{i}").alias("density"))
        for i, (name, _pattern, _role) in enumerate(catalog)
    ]
    cols = []
    for side, group in (("sig", GROUP_FOREGROUND), ("bg", GROUP_BACKGROUND)):
        hits, genes, density = (F.sum(F.when(F.col("grp") == group, F.col(c))) for c in ("hits", "genes", "density"))
        cols += [
            F.coalesce(hits, F.lit(0)).cast("long").alias(f"{side}_count"),
            F.coalesce(genes, F.lit(0)).cast("long").alias(f"{side}_proteins"),
            (density / genes).alias(f"{side}_density"),
        ]
    return sums.select("study_id", "grp", "genes", F.inline(F.array(*motifs))).groupBy("study_id", "motif").agg(*cols)


def heuristic_scores(totals: DataFrame) -> DataFrame:
    """Heuristic odds and score on match totals (not valid statistics; kept for comparability).

    Match counts are subtracted from gene counts, so the odds can be negative,
    and the score rises with enrichment; prefer :func:`fisher_enrichment`.
    """
    a, n = F.col("sig_count").cast("double"), F.col("sig_proteins").cast("double")
    b, m = F.col("bg_count").cast("double"), F.col("bg_proteins").cast("double")
    odds = (
        F.when((a == 0) & (b == 0), F.lit(None).cast("double"))
        .when(b == 0, F.lit(float("inf")))
        .otherwise((a / (n - a + 1e-6)) / (b / (m - b + 1e-6)))
    )
    p = F.lit(1.0) - F.exp(-(a * m) / (n * b + 1e-6))
    return totals.select(
        "study_id", "motif", odds.alias("odds_ratio"), p.alias("p_value"), (neg_log10(p) + 0.0).alias("neg_log10_p")
    )


def fisher_enrichment(groups: DataFrame, hits: DataFrame) -> DataFrame:
    """One-sided Fisher test per study and motif on genes carrying the motif, BH-adjusted."""
    joined = groups.join(hits, "gene")
    is_fg = F.col("grp") == GROUP_FOREGROUND
    is_bg = F.col("grp") == GROUP_BACKGROUND
    counts = joined.groupBy("study_id", "motif").agg(
        F.count_if(is_fg & (F.col("hits") > 0)).alias("fg_with"),
        F.count_if(is_fg).alias("fg_genes"),
        F.count_if(is_bg & (F.col("hits") > 0)).alias("bg_with"),
        F.count_if(is_bg).alias("bg_genes"),
    ).where((F.col("fg_genes") > 0) & (F.col("bg_genes") > 0))
    a, n, b, m = F.col("fg_with"), F.col("fg_genes"), F.col("bg_with"), F.col("bg_genes")
    denominator = (n - a) * b
    scored = counts.withColumns(
        {
            "odds_ratio": F.when(denominator != 0, (a * (m - b)).cast("double") / denominator.cast("double")),
            "p_value": hypergeom_upper_tail(a, n + m, a + b, n),
        }
    )
    # A study has one row per catalog motif, so each adjustment group is small.
    return bh_adjust(scored, "p_value", ["study_id"], bounded=True).select(
        "study_id", "motif", "fg_with", "fg_genes", "bg_with", "bg_genes", "odds_ratio", "p_value", "p_adj"
    )


def fisher_by_direction(fold_changes: DataFrame, sequences: DataFrame, min_length: int = 2) -> DataFrame:
    """Two-sided Fisher test per study and motif: do genes that went up and down carry it equally often?

    ``fold_changes`` is (study_id, gene, log2fc); only its genes are scanned. Studies
    without genes of either direction have no rows.
    """
    changed = fold_changes.where((F.length("gene") >= min_length) & (F.col("log2fc") != 0))
    hits = motif_hits(sequences.join(changed.select("gene").distinct(), "gene", "left_semi"))
    up, carries = F.col("log2fc") > 0, F.col("hits") > 0
    counts = changed.join(hits, "gene").groupBy("study_id", "motif").agg(
        F.count_if(up & carries).alias("up_with"), F.count_if(up).alias("up_genes"),
        F.count_if(~up & carries).alias("down_with"), F.count_if(~up).alias("down_genes"),
    ).where((F.col("up_genes") > 0) & (F.col("down_genes") > 0))
    a, n, b, m = (F.col(c) for c in ("up_with", "up_genes", "down_with", "down_genes"))
    scored = counts.withColumns(
        {
            "odds_ratio": F.try_divide((a * (m - b)).cast("double"), ((n - a) * b).cast("double")),
            "p_value": hypergeom_two_sided(a, n + m, a + b, n),
        }
    )
    return bh_adjust(scored, "p_value", ["study_id"], bounded=True).select(
        "study_id", "motif", "up_with", "up_genes", "down_with", "down_genes", "odds_ratio", "p_value", "p_adj"
    )


def leading_motif(scores: DataFrame, studies: DataFrame, default: str = "PKA", catalog=CATALOG) -> DataFrame:
    """(study_id, top_motif, top_motif_pattern): each study's motif with the least heuristic p, or ``default`` without one."""
    known = scores.where(F.col("p_value").isNotNull())
    best = known.groupBy("study_id").agg(F.min(F.struct("p_value", "motif"))["motif"].alias("best"))
    motif = F.coalesce("best", F.lit(default))
    return studies.select("study_id").join(best, "study_id", "left").select(
        "study_id", motif.alias("top_motif"), _catalog_lookup(motif, 1, catalog).alias("top_motif_pattern")
    )


def top_motifs(scores: DataFrame, k: int = 15) -> DataFrame:
    """Per study, up to k motifs with heuristic odds above 1, by heuristic p then motif."""
    w = Window.partitionBy("study_id").orderBy(F.col("p_value").asc_nulls_last(), "motif")
    kept = scores.where(F.col("odds_ratio") > 1)
    ranked = kept.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("study_id", "rank", "motif", "odds_ratio", "p_value")


def density_by_category(categories: DataFrame, sequences: DataFrame, hits: DataFrame, min_length: int = 2) -> DataFrame:
    """Per study, regulation category and motif: genes with a sequence and their mean density."""
    members = (
        categories.select("study_id", "category", F.explode(clean_symbols(F.col("gene"))).alias("gene"))
        .where(F.length("gene") >= min_length)
        .distinct()
        .join(sequences.select("gene"), "gene", "left_semi")
    )
    return members.join(hits, "gene").groupBy("study_id", "category", "motif").agg(
        F.count(F.lit(1)).alias("genes"), F.avg("density").alias("mean_density")
    )
