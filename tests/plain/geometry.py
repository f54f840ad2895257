"""Reference dimensionality reduction, clustering and cluster validity metrics using full distance matrices."""

import numpy as np
import pyarrow.parquet as pq


def read_stored_points(data_dir):
    """Return the IDs and vectors of the valid points, sorted by ID."""
    rows = (
        pq.read_table(f"{data_dir}/incident_vectors.parquet")
        .sort_by("record_id")
        .to_pylist()
    )
    valid_rows = [
        row
        for row in rows
        if len(row["features"] or ()) == 11
        and np.isfinite(np.array(row["features"], float)).all()
    ]
    return np.array([row["record_id"] for row in valid_rows]), np.array(
        [row["features"] for row in valid_rows]
    )


def read_stored_centres(data_dir):
    table = (
        pq.read_table(f"{data_dir}/start_centres.parquet")
        .sort_by("centre_id")
        .to_pydict()
    )
    return np.array(table["centre_id"]), np.array(table["features"])


def assign_to_stored_centres(data_dir):
    (ids, vectors), (centre_ids, centres) = read_stored_points(
        data_dir
    ), read_stored_centres(data_dir)
    return ids, vectors, centre_ids[pairwise_distances(vectors, centres).argmin(axis=1)]


def pairwise_distances(left, right=None):
    right = left if right is None else right
    return np.sqrt(
        sum((left[:, [axis]] - right[:, axis]) ** 2 for axis in range(left.shape[1]))
    )


def find_nearest_neighbours(vectors, k):
    """Return the indices of each point's ``k`` nearest neighbours, excluding itself. Ties go to the lower index."""
    distances = pairwise_distances(vectors)
    np.fill_diagonal(distances, np.inf)
    return np.argsort(distances, axis=1, kind="stable")[:, : min(k, len(vectors) - 1)]


def pca_scores(vectors):
    centred = vectors - vectors.mean(axis=0)
    axes = np.linalg.svd(centred, full_matrices=False)[2]
    return (
        centred
        @ np.array([axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes]).T
    )


def stress(vectors, embedding):
    distances = pairwise_distances(vectors)
    return np.linalg.norm(distances - pairwise_distances(embedding)) / np.linalg.norm(
        distances
    )


def fit_mds(vectors, n_iter=150):
    """Fit MDS by stress majorisation (SMACOF) over all pairs, initialised from the first two principal components."""
    distances = pairwise_distances(vectors)
    embedding = pca_scores(vectors)[:, :2]
    for _ in range(n_iter):
        ratios = distances / np.maximum(pairwise_distances(embedding), 1e-12)
        embedding = (
            ratios.sum(axis=1)[:, None] * embedding - ratios @ embedding
        ) / len(vectors)
    return embedding


def lle_weight_matrix(vectors, k=15):
    """Return the LLE weight matrix, where row ``i`` reconstructs point ``i`` from its neighbours."""
    matrix = np.zeros((len(vectors), len(vectors)))
    for i, neighbours in enumerate(find_nearest_neighbours(vectors, k)):
        gram = (vectors[neighbours] - vectors[i]) @ (vectors[neighbours] - vectors[i]).T
        weights = np.linalg.inv(
            gram + 0.001 * (gram.trace() or 1) * np.eye(len(neighbours))
        ).sum(axis=1)
        matrix[i, neighbours] = weights / weights.sum()
    return matrix


def inertia(vectors, labels):
    return sum(
        ((vectors[labels == c] - vectors[labels == c].mean(axis=0)) ** 2).sum()
        for c in np.unique(labels)
    )


def lloyd(vectors, centres):
    """Run Lloyd's algorithm and return the final centres and the iteration count."""
    for iteration in range(1, 301):
        labels = pairwise_distances(vectors, centres).argmin(axis=1)
        updated = np.array(
            [
                vectors[labels == c].mean(axis=0) if c in labels else old
                for c, old in enumerate(centres)
            ]
        )
        if ((updated - centres) ** 2).sum() <= 1e-4 * vectors.var(axis=0).mean():
            return updated, iteration
        centres = updated
    return centres, 300


def best_kmeans(vectors, k, starts=30):
    rng, clusterings = np.random.default_rng(0), []
    for _ in range(starts):
        centres = vectors[[rng.integers(len(vectors))]]
        while len(centres) < k:
            costs = pairwise_distances(vectors, centres).min(axis=1) ** 2
            centres = np.vstack(
                [centres, vectors[rng.choice(len(vectors), p=costs / costs.sum())]]
            )
        clusterings.append(
            pairwise_distances(vectors, lloyd(vectors, centres)[0]).argmin(axis=1)
        )
    return min(clusterings, key=lambda labels: inertia(vectors, labels))


def ward(clusters):
    """Yield Ward linkage merges as (left, right, height, members), given a mapping of cluster label to vectors."""
    labels = sorted(clusters)
    members = {label: [label] for label in labels}
    sizes = np.array([len(clusters[label]) for label in labels], float)
    sums = np.array([clusters[label].sum(axis=0) for label in labels])
    while len(labels) > 1:
        heights = np.sqrt(
            2 * np.outer(sizes, sizes) / np.add.outer(sizes, sizes)
        ) * pairwise_distances(sums / sizes[:, None])
        heights[np.tril_indices(len(labels))] = np.inf
        i, j = np.unravel_index(heights.argmin(), heights.shape)
        members[labels[i]] = members[labels[i]] + members.pop(labels[j])
        yield labels[i], labels.pop(j), heights[i, j], members[labels[i]]
        sizes[i], sums[i] = sizes[i] + sizes[j], sums[i] + sums[j]
        sizes = np.delete(sizes, j)
        sums = np.delete(sums, j, axis=0)


def dbscan(ids, vectors, radius, min_points):
    """Return each point's role (core, border or noise) and cluster ID. Expects ``ids`` in ascending order."""
    adjacency = pairwise_distances(vectors) <= radius
    is_core = adjacency.sum(axis=1) >= min_points
    clusters = np.full(len(ids), None)
    for start in np.flatnonzero(is_core):
        frontier = [start] if clusters[start] is None else []
        while len(frontier):
            reached = adjacency[frontier].any(axis=0) & np.equal(clusters, None)
            clusters[reached] = int(ids[start])
            frontier = np.flatnonzero(reached & is_core)
    return (
        np.where(
            is_core, "core", np.where(np.equal(clusters, None), "noise", "border")
        ).tolist(),
        clusters,
    )


def silhouettes(vectors, labels):
    unique_labels, cluster_idx, sizes = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    distance_sums = pairwise_distances(vectors) @ (labels[:, None] == unique_labels)
    rows = np.arange(len(vectors))
    within = distance_sums[rows, cluster_idx] / np.maximum(sizes[cluster_idx] - 1, 1)
    between = distance_sums / sizes
    between[rows, cluster_idx] = np.inf
    return np.where(
        sizes[cluster_idx] > 1,
        (between.min(axis=1) - within) / np.maximum(within, between.min(axis=1)),
        0,
    )


def indices(vectors, labels):
    """Return the mean silhouette, Davies-Bouldin and Calinski-Harabasz scores."""
    clusters = [vectors[labels == label] for label in np.unique(labels)]
    means = np.array([cluster.mean(axis=0) for cluster in clusters])
    scatters = np.array(
        [
            np.linalg.norm(cluster - cluster.mean(axis=0), axis=1).mean()
            for cluster in clusters
        ]
    )
    similarities = np.add.outer(scatters, scatters) / (
        pairwise_distances(means) + np.diag(np.full(len(means), np.inf))
    )
    within_ss = inertia(vectors, labels)
    total_ss = inertia(vectors, np.zeros(len(vectors)))
    variance_ratio = (
        (total_ss - within_ss)
        / (len(clusters) - 1)
        / (within_ss / (len(vectors) - len(clusters)))
    )
    return (
        silhouettes(vectors, labels).mean(),
        similarities.max(axis=1).mean(),
        variance_ratio,
    )


def estimate_mixture_params(vectors, labels):
    """Estimate Gaussian mixture weights, means and pooled covariance from cluster labels."""
    _, cluster_idx, sizes = np.unique(labels, return_inverse=True, return_counts=True)
    means = np.array(
        [vectors[cluster_idx == c].mean(axis=0) for c in range(len(sizes))]
    )
    return (
        sizes / len(vectors),
        means,
        np.cov((vectors - means[cluster_idx]).T, bias=True)
        + 1e-6 * np.eye(vectors.shape[1]),
    )


def mixture_scores(vectors, weights, means, covariance):
    """Return each point's most likely component, its posterior probability, and the point's log density."""
    offsets = vectors[:, None] - means
    mahalanobis_sq = np.einsum(
        "nki,ij,nkj->nk", offsets, np.linalg.inv(covariance), offsets
    )
    log_joint = (
        np.log(weights)
        - (mahalanobis_sq + np.linalg.slogdet(2 * np.pi * covariance)[1]) / 2
    )
    log_density = np.logaddexp.reduce(log_joint, axis=1)
    return (
        log_joint.argmax(axis=1),
        np.exp(log_joint.max(axis=1) - log_density),
        log_density,
    )


def is_same_clustering(left, right):
    return len(set(zip(left, right, strict=True))) == len(set(left)) == len(set(right))
