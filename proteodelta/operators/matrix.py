"""Sample structure: the sample-by-protein matrix, z-scores, distances, clustering and PCA.

A study has 2k samples (k = its replicate count), labelled SEN1..SENk and
RES1..RESk. Proteins are the features, so the matrix is never transposed:

* z-scores, distances between samples and the PCA Gram matrix are row-local
  arithmetic followed by one aggregation per study with map-side partial
  sums. The driver never sees a protein-sized table.
* Only the 2k-by-2k eigenproblem of each study's Gram matrix and the
  average-linkage merges over a study's (at most 50) top proteins run in
  pandas, one bounded group per study.
"""

from __future__ import annotations

import itertools
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proteodelta.functions.genes import display_label

# The grouped pandas steps below are shipped to Python workers by value, so
# executors need numpy and pandas but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CONTROL_COLUMNS = ("s1", "s2", "s3")
TREATED_COLUMNS = ("r1", "r2", "r3")
CONTROL_COHORT = "SEN"
TREATED_COHORT = "RES"


def sample_slots() -> list[tuple[str, str, str, int]]:
    """(column, label, cohort, replicate) of every possible sample slot."""
    slots = [(c, f"{CONTROL_COHORT}{i}", CONTROL_COHORT, i) for i, c in enumerate(CONTROL_COLUMNS, start=1)]
    slots += [(c, f"{TREATED_COHORT}{i}", TREATED_COHORT, i) for i, c in enumerate(TREATED_COLUMNS, start=1)]
    return slots


def _used(replicate: int) -> Column:
    return F.col("replicates") >= replicate


def with_design(current: DataFrame, studies: DataFrame) -> DataFrame:
    """Attach each study's replicate count (a small per-study lookup)."""
    return current.join(studies.select("study_id", "replicates"), "study_id")


def top_effect_proteins(sig: DataFrame, k: int = 50) -> DataFrame:
    """Per study, the k significant proteins with the largest |log2fc|, raw intensities kept."""
    w = Window.partitionBy("study_id").orderBy(F.abs("log2fc").desc(), "protein_id")
    ranked = sig.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        "study_id", "rank", "protein_id", display_label(F.col("gene"), F.col("protein_id")).alias("label"),
        "log2fc", "s1", "s2", "s3", "r1", "r2", "r3",
    )


def sample_matrix_long(designed: DataFrame) -> DataFrame:
    """(study_id, protein_id, label, sample, cohort, value) for every present sample value."""
    cells = F.array(
        *[
            F.struct(F.lit(label).alias("sample"), F.lit(cohort).alias("cohort"),
                     F.when(_used(rep), F.col(col)).alias("value"))
            for col, label, cohort, rep in sample_slots()
        ]
    )
    long = designed.select(
        "study_id", "protein_id", display_label(F.col("gene"), F.col("protein_id")).alias("label"), F.inline(cells)
    )
    return long.where(F.col("value").isNotNull())


def _complete(designed: DataFrame) -> Column:
    checks = [F.when(_used(rep), F.col(col).isNotNull()).otherwise(F.lit(True)) for col, _l, _c, rep in sample_slots()]
    cond = checks[0]
    for c in checks[1:]:
        cond = cond & c
    return cond


def zscore_rows(designed: DataFrame) -> DataFrame:
    """Complete rows with one z column per sample slot (NULL for unused slots).

    z = (value - row mean) / population sd over the study's 2k samples; a
    constant row gets z = 0 everywhere. Adds ``constant`` for constant rows.
    """
    slots = sample_slots()
    complete = designed.where(_complete(designed))
    n = F.col("replicates") * 2
    total = sum(F.when(_used(rep), F.col(col)).otherwise(F.lit(0.0)) for col, _l, _c, rep in slots)
    with_mean = complete.withColumn("_mean", total / n)
    ss = sum(
        F.when(_used(rep), (F.col(col) - F.col("_mean")) * (F.col(col) - F.col("_mean"))).otherwise(F.lit(0.0))
        for col, _l, _c, rep in slots
    )
    used = [F.when(_used(rep), F.col(col)) for col, _l, _c, rep in slots]
    # Equal values have no spread; their computed deviation may differ from 0 by rounding.
    spread = F.when(F.greatest(*used) == F.least(*used), F.lit(0.0)).otherwise(F.sqrt(ss / n))
    with_sd = with_mean.withColumn("_sd", spread)
    zs = {
        f"z_{label}": F.when(_used(rep), F.when(F.col("_sd") == 0, F.lit(0.0)).otherwise((F.col(col) - F.col("_mean")) / F.col("_sd")))
        for col, label, _c, rep in slots
    }
    return with_sd.withColumns(zs).withColumn("constant", F.col("_sd") == 0).drop("_mean", "_sd")


def row_zscores_long(z: DataFrame) -> DataFrame:
    cells = F.array(
        *[F.struct(F.lit(label).alias("sample"), F.col(f"z_{label}").alias("z")) for _c, label, _co, _r in sample_slots()]
    )
    return z.select("study_id", "protein_id", F.inline(cells)).where(F.col("z").isNotNull())


def top_protein_z(top: DataFrame, studies: DataFrame) -> DataFrame:
    """z rows of each study's top proteins that are complete and not constant, with their rank and label.

    The top rows carry their intensities, so no other abundance row is needed.
    """
    return zscore_rows(with_design(top, studies)).where(~F.col("constant"))


def sample_distances(top_z: DataFrame) -> DataFrame:
    """Euclidean distance between every two samples of a study over its top proteins' z."""
    slots = sample_slots()
    pairs = [
        (a, b) if a[1] < b[1] else (b, a) for a, b in itertools.combinations(slots, 2)
    ]
    sums = [
        F.sum((F.col(f"z_{a[1]}") - F.col(f"z_{b[1]}")) * (F.col(f"z_{a[1]}") - F.col(f"z_{b[1]}"))).alias(f"{a[1]}|{b[1]}")
        for a, b in pairs
    ]
    agg = top_z.groupBy("study_id").agg(*sums)
    cells = F.array(
        *[
            F.struct(F.lit(a[1]).alias("sample_a"), F.lit(b[1]).alias("sample_b"), F.sqrt(F.col(f"`{a[1]}|{b[1]}`")).alias("distance"))
            for a, b in pairs
        ]
    )
    return agg.select("study_id", F.inline(cells)).where(F.col("distance").isNotNull())


def protein_distances(top_z: DataFrame) -> DataFrame:
    """Euclidean distance between every two top proteins of a study over its samples.

    The pairs are bounded by the top-k cut (at most k(k-1)/2 per study).
    """
    labels = [label for _c, label, _co, _r in sample_slots()]
    vec = top_z.select("study_id", "protein_id", F.array(*[F.col(f"z_{lab}") for lab in labels]).alias("z"))
    a = vec.select("study_id", F.col("protein_id").alias("protein_a"), F.col("z").alias("za"))
    b = vec.select("study_id", F.col("protein_id").alias("protein_b"), F.col("z").alias("zb"))
    pairs = a.join(b, "study_id").where(F.col("protein_a") < F.col("protein_b"))
    sq = F.zip_with("za", "zb", lambda x, y: F.when(x.isNotNull() & y.isNotNull(), (x - y) * (x - y)).otherwise(F.lit(0.0)))
    return pairs.select(
        "study_id", "protein_a", "protein_b", F.sqrt(F.aggregate(sq, F.lit(0.0), lambda acc, v: acc + v)).alias("distance")
    )


def _average_linkage(items: list[str], dist: dict[tuple[str, str], float]) -> list[tuple[int, str, str, float, int]]:
    clusters: dict[str, list[str]] = {it: [it] for it in items}
    merges = []
    step = 0
    while len(clusters) > 1:
        best = None
        names = sorted(clusters)
        for i, x in enumerate(names):
            for y in names[i + 1:]:
                members_x, members_y = clusters[x], clusters[y]
                total = 0.0
                for p in members_x:
                    for q in members_y:
                        total += dist[(p, q) if p < q else (q, p)]
                height = total / (len(members_x) * len(members_y))
                key = (height, x, y)
                if best is None or key < best:
                    best = key
        height, x, y = best
        step += 1
        merged = clusters.pop(x) + clusters.pop(y)
        clusters[min(x, y)] = merged
        merges.append((step, x, y, float(height), len(merged)))
    return merges


LINKAGE_SCHEMA = "study_id long, step int, left string, right string, height double, size int"


def average_linkage(distances: DataFrame, a_col: str, b_col: str) -> DataFrame:
    """Average-linkage merge table per study from a pairwise distance table.

    Items are named by text; ties in height go to the pair with the least
    (lesser name, greater name); a merged cluster takes its least member's
    name. Each study is one pandas group of at most k(k-1)/2 distances.
    """

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        dist = {}
        items = set()
        for a, b, d in zip(pdf[a_col], pdf[b_col], pdf["distance"]):
            key = (a, b) if a < b else (b, a)
            dist[key] = float(d)
            items.update((a, b))
        rows = _average_linkage(sorted(items), dist)
        out = pd.DataFrame(rows, columns=["step", "left", "right", "height", "size"])
        out.insert(0, "study_id", pdf["study_id"].iloc[0])
        return out

    return distances.select("study_id", a_col, b_col, "distance").groupBy("study_id").applyInPandas(merge, LINKAGE_SCHEMA)


def leaf_order(merges: DataFrame, items: DataFrame) -> DataFrame:
    """(study_id, item, position): items from 1 in the order of the leaves of their study's merge tree.

    Members of every merged cluster stand together. ``merges`` is as from
    :func:`average_linkage`; ``items`` is (study_id, item, priority). A single item goes
    before a merged cluster, an earlier merge before a later one, and of two single
    items the one of lesser priority first. A study with one item has no merges.
    """

    def order(merged: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        # Each cluster: (0 for an item, 1 for a merged cluster; priority or step), and its leaves in order.
        clusters = {item: ((0, priority), [item]) for item, priority in zip(own["item"], own["priority"], strict=True)}
        for step, left, right in merged.sort_values("step")[["step", "left", "right"]].itertuples(index=False):
            first, second = sorted((clusters.pop(left), clusters.pop(right)), key=lambda c: c[0])
            clusters[min(left, right)] = (1, step), first[1] + second[1]
        leaves = [item for _, members in clusters.values() for item in members]
        return pd.DataFrame({"study_id": own["study_id"].iloc[:1].repeat(len(leaves)).array, "item": leaves, "position": range(1, len(leaves) + 1)})

    return merges.groupBy("study_id").cogroup(items.groupBy("study_id")).applyInPandas(order, "study_id long, item string, position int")


def clustered_heatmap(top_z: DataFrame) -> DataFrame:
    """One cell per study, top protein and sample: z and the places of row and column in the clustered heatmap.

    ``top_z`` is as from :func:`top_protein_z`; it is read several times, so it should be stored.
    """
    samples = {label: place for place, (_c, label, _co, _r) in enumerate(sample_slots())}
    cells = row_zscores_long(top_z)
    place = F.create_map(*[F.lit(x) for pair in samples.items() for x in pair])
    columns = leaf_order(
        average_linkage(sample_distances(top_z), "sample_a", "sample_b"),
        cells.select("study_id", F.col("sample").alias("item"), place[F.col("sample")].alias("priority")).distinct(),
    )
    rows = leaf_order(
        average_linkage(protein_distances(top_z), "protein_a", "protein_b"),
        top_z.select("study_id", F.col("protein_id").alias("item"), F.col("rank").alias("priority")),
    )
    rows = rows.select("study_id", F.col("item").alias("protein_id"), F.col("position").alias("row_position"))
    columns = columns.select("study_id", F.col("item").alias("sample"), F.col("position").alias("column_position"))
    labelled = cells.join(top_z.select("study_id", "protein_id", "label"), ["study_id", "protein_id"])
    return labelled.join(rows, ["study_id", "protein_id"]).join(columns, ["study_id", "sample"]).select(
        "study_id", "protein_id", "sample", "label", "row_position", "column_position", "z"
    )


PCA_SCHEMA = "study_id long, sample string, cohort string, pc1 double, pc2 double, ev1 double, ev2 double, trace double"


def gram_matrices(z: DataFrame) -> DataFrame:
    """Per study, the samples-by-samples Gram matrix of the standardized matrix (partial sums)."""
    labels = [label for _c, label, _co, _r in sample_slots()]
    sums = [
        F.sum(F.col(f"z_{a}") * F.col(f"z_{b}")).alias(f"g_{a}_{b}")
        for i, a in enumerate(labels)
        for b in labels[i:]
    ]
    return z.groupBy("study_id").agg(F.first("replicates").alias("replicates"), *sums)


def pca_from_gram(gram: DataFrame) -> DataFrame:
    """Scores on the first two principal components per sample, from each study's Gram matrix.

    With G = X X' = U L U', the projection of sample i on the j-th unit
    eigenvector of X'X is U[i, j] * sqrt(L[j]). Each component's sign makes
    its largest-magnitude score positive; a zero-variance component scores 0.
    """
    slots = sample_slots()

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, row in pdf.iterrows():
            k = int(row["replicates"])
            used = [(lab, coh) for _c, lab, coh, rep in slots if rep <= k]
            labels = [lab for lab, _ in used]
            n = len(labels)
            g = np.zeros((n, n))
            all_labels = [lab for _c, lab, _co, _r in slots]
            for i, a in enumerate(labels):
                for j, b in enumerate(labels):
                    ia, ib = all_labels.index(a), all_labels.index(b)
                    key = f"g_{a}_{b}" if ia <= ib else f"g_{b}_{a}"
                    g[i, j] = row[key]
            vals, vecs = np.linalg.eigh(g)
            order = np.argsort(vals)[::-1]
            vals, vecs = vals[order], vecs[:, order]
            trace = float(np.trace(g))
            scores = []
            for j in range(2):
                lam = max(float(vals[j]), 0.0) if j < n else 0.0
                if j >= n or lam <= 1e-12 * max(trace, 1.0):
                    scores.append(np.zeros(n))
                    continue
                s = vecs[:, j] * np.sqrt(lam)
                if s[np.argmax(np.abs(s))] < 0:
                    s = -s
                scores.append(s)
            ev = [float(vals[j]) if j < n else 0.0 for j in range(2)]
            for i, (lab, coh) in enumerate(used):
                out.append((int(row["study_id"]), lab, coh, float(scores[0][i]), float(scores[1][i]), ev[0], ev[1], trace))
        return pd.DataFrame(out, columns=["study_id", "sample", "cohort", "pc1", "pc2", "ev1", "ev2", "trace"])

    return gram.groupBy("study_id").applyInPandas(solve, PCA_SCHEMA)


def explained_variance(pca: DataFrame) -> DataFrame:
    per_study = pca.groupBy("study_id").agg(F.first("ev1").alias("ev1"), F.first("ev2").alias("ev2"), F.first("trace").alias("trace"))
    cells = F.array(
        F.struct(F.lit(1).alias("component"), F.col("ev1").alias("ev")),
        F.struct(F.lit(2).alias("component"), F.col("ev2").alias("ev")),
    )
    return per_study.select("study_id", "trace", F.inline(cells)).select(
        "study_id", "component", F.when(F.col("trace") > 0, 100.0 * F.col("ev") / F.col("trace")).alias("percent")
    )


def protein_loadings(z: DataFrame, pca: DataFrame) -> DataFrame:
    """(study_id, component, protein_id, label, loading): each complete protein's part in the first two components.

    A component's unit eigenvector over proteins is X' s / L, with the samples' scores s
    and the eigenvalue L: one product of short rows for each protein, joined to one row
    of scores for each study. A component without variance has no loadings.
    """
    labels = [label for _c, label, _co, _r in sample_slots()]
    scores = pca.groupBy("study_id").agg(
        *[F.first(f"ev{j}").alias(f"ev{j}") for j in (1, 2)],
        *[F.max(F.when(F.col("sample") == label, F.col(f"pc{j}"))).alias(f"p{j}_{label}") for j in (1, 2) for label in labels],
    )

    def component(j: int) -> Column:
        total = sum(F.coalesce(F.col(f"z_{label}") * F.col(f"p{j}_{label}"), F.lit(0.0)) for label in labels)
        size = F.greatest(*[F.abs(F.coalesce(f"p{j}_{label}", F.lit(0.0))) for label in labels])
        return F.struct(F.lit(j).alias("component"), F.when(size > 0, total / F.col(f"ev{j}")).alias("loading"))

    shown = display_label(F.col("gene"), F.col("protein_id")).alias("label")
    long = z.join(scores, "study_id").select("study_id", "protein_id", shown, F.inline(F.array(component(1), component(2))))
    return long.where(F.col("loading").isNotNull()).select("study_id", "component", "protein_id", "label", "loading")


def cohort_regression(points: DataFrame, x: str = "pc1", y: str = "pc2", by=("study_id", "cohort")) -> DataFrame:
    """Least-squares line of y on x per cohort with two or more points, and its x range."""
    agg = points.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"),
        F.var_pop(x).alias("_vx"),
        F.covar_pop(x, y).alias("_cxy"),
        F.avg(x).alias("_mx"),
        F.avg(y).alias("_my"),
        F.min(x).alias("_min"),
        F.max(x).alias("_max"),
    ).where(F.col("_n") >= 2)
    slope = F.when(F.col("_vx") > 0, F.col("_cxy") / F.col("_vx"))
    return agg.select(
        *by,
        slope.alias("slope"),
        (F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        (F.col("_min") - 1).alias("x_from"),
        (F.col("_max") + 1).alias("x_to"),
    )


def cohort_ellipse(points: DataFrame, x: str = "pc1", y: str = "pc2", by=("study_id", "cohort"), n_std: float = 1.5) -> DataFrame:
    """Covariance ellipse per cohort: centre, axes 2 * n_std * sqrt(eigenvalue), angle of the major axis."""
    agg = points.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg(x).alias("centre_x"),
        F.avg(y).alias("centre_y"),
        F.var_samp(x).alias("_a"),
        F.var_samp(y).alias("_c"),
        F.covar_samp(x, y).alias("_b"),
    ).where(F.col("_n") >= 2)
    half = F.hypot((F.col("_a") - F.col("_c")) / 2, F.col("_b"))
    mid = (F.col("_a") + F.col("_c")) / 2
    big = F.greatest(mid + half, F.lit(0.0))
    small = F.greatest(mid - half, F.lit(0.0))
    raw_angle = F.degrees(F.atan2(2 * F.col("_b"), F.col("_a") - F.col("_c"))) / 2
    turned = F.when(raw_angle < 0, raw_angle + 180.0).otherwise(raw_angle)
    # Next to a tiny negative angle, 180 is the nearest double; it stands for 0.
    angle = F.when(half == 0, F.lit(None).cast("double")).when(turned >= 180.0, F.lit(0.0)).otherwise(turned)
    return agg.select(
        *by, "centre_x", "centre_y", (2 * n_std * F.sqrt(big)).alias("width"), (2 * n_std * F.sqrt(small)).alias("height"),
        angle.alias("angle"),
    )
