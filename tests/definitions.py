"""Expected results of the named analyses, computed from the raw tables in plain Python, without Spark or SQL."""

import math
from collections import Counter
from functools import cached_property
from itertools import combinations, combinations_with_replacement, product

import pyarrow.parquet as pq

from tests import brute


def overlap_counts(items: dict, threshold: int) -> dict[tuple, int]:
    users = sorted(user for user in items if len(items[user]) >= threshold)
    return {
        (a, b): n
        for a, b in combinations(users, 2)
        if (n := len(items[a] & items[b])) >= threshold
    }


def undirected_edges(links) -> set[tuple]:
    return {
        (min(src, dst), max(src, dst))
        for src, dst in links
        if src and dst and src != dst
    }


def with_community_sizes(labels: dict) -> list[tuple]:
    sizes = Counter(labels.values())
    return [(vertex, label, sizes[label]) for vertex, label in labels.items()]


def rank_by_count(counts: Counter) -> list:
    return sorted(counts, key=lambda key: (-counts[key], key))


class ReferenceInputs:
    """Input relations and graphs for the analyses, built from the tables in a folder."""

    def __init__(self, folder: str):
        self.folder = folder
        self.pairs = {
            pair for pair in self.read("visits", "user_id", "business_id") if all(pair)
        }
        self.items, self.users = brute.item_sets(self.pairs), brute.item_sets(
            p[::-1] for p in self.pairs
        )
        self.loose = overlap_counts(self.items, 4)
        self.edges = self.at(7)
        self.near, self.labels = brute.adjacency(self.edges), brute.propagate_labels(
            self.edges
        )
        self.members = brute.group_by_label(self.labels)
        self.declared = self.read("user_links", "src", "dst", "relationship")
        self.links = undirected_edges(row[:2] for row in self.declared)
        self.friends = undirected_edges(
            row[:2] for row in self.declared if row[2] == "friend"
        )

    def read(self, table: str, *columns: str) -> list[tuple]:
        arrow_table = pq.read_table(
            f"{self.folder}/{table}.parquet", columns=list(columns)
        )
        return list(zip(*arrow_table.to_pydict().values()))

    def at(self, threshold: int) -> list[tuple]:
        return [edge for edge, overlap in self.loose.items() if overlap >= threshold]

    def visited(self, users) -> Counter:
        return Counter(item for user in users for item in self.items[user])

    @cached_property
    def purchases(self) -> list[tuple]:
        customer_by_order = dict(self.read("orders", "o_orderkey", "o_custkey"))
        line_items = self.read("lineitem", "l_orderkey", "l_partkey")
        customer_parts = [
            (customer_by_order.get(order), part) for order, part in line_items
        ]
        return list(
            overlap_counts(
                brute.item_sets(
                    (str(c), p) for c, p in customer_parts if None not in (c, p)
                ),
                4,
            )
        )


class ReferenceAnalyses(ReferenceInputs):
    """Each method returns the expected rows for the analysis of the same name."""

    def ingest_audit(self):
        seen = set()
        categories_by_file = {}
        extra_field_counts = Counter()
        for file_name, _, line in sorted(
            self.read("visit_lines", "file_name", "line_no", "line")
        ):
            fields = tuple(line.split(","))
            pair = fields[:2]
            checks = [
                not line,
                fields[0] == "user_id",
                len(fields) == 1,
                not all(pair),
                pair in seen,
            ]
            category = [*checks, True].index(True)
            categories_by_file.setdefault(file_name, []).append(category)
            extra_field_counts[file_name] += category >= 4 and len(fields) > 2
            seen.add(fields[:2])
        for file_name, categories in categories_by_file.items():
            yield file_name, len(categories), *map(
                categories.count, range(6)
            ), extra_field_counts[file_name], categories[0] == 1

    def link_audit(self):
        known_users = {user for (user,) in self.read("user_profiles", "user_id")}
        for relationship in {row[2] for row in self.declared}:
            rows = [row[:2] for row in self.declared if row[2] == relationship]
            complete_rows = [row for row in rows if all(row)]
            valid_rows = [(src, dst) for src, dst in complete_rows if src != dst]
            pairs = set(valid_rows)
            counts = (
                len(rows),
                len(rows) - len(complete_rows),
                len(complete_rows) - len(valid_rows),
                len(pairs),
            )
            one_way = sum(pair[::-1] not in pairs for pair in pairs)
            unknown = sum(not known_users.issuperset(pair) for pair in pairs)
            yield relationship, *counts, len(valid_rows) - len(pairs), one_way, unknown

    def user_business_sets(self):
        return [(user, len(items), sorted(items)) for user, items in self.items.items()]

    def edge_evidence(self):
        for a, b in self.edges:
            shared = sorted(self.items[a] & self.items[b])
            yield a, b, shared, len(self.items[a] ^ self.items[b]), sum(
                1 / len(self.users[i]) for i in shared
            )

    def neighbour_lists(self):
        return [
            (vertex, len(neighbours), sorted(neighbours))
            for vertex, neighbours in self.near.items()
        ]

    def graph_summary(self):
        eligible = sum(len(items) >= 7 for items in self.items.values())
        degrees = list(map(len, self.near.values()))
        graph_stats = (
            len(degrees),
            len(self.edges),
            max(degrees),
            sum(degrees) / len(degrees),
        )
        return [
            (len(self.pairs), len(self.items), len(self.users), eligible, *graph_stats)
        ]

    def threshold_sweep(self):
        for threshold in range(4, 13):
            sizes = Counter(brute.components(self.at(threshold)).values())
            largest = max(sizes.values(), default=0)
            yield threshold, sizes.total(), len(self.at(threshold)), len(sizes), largest

    def threshold_stability(self):
        for threshold in filter(self.at, range(5, 13)):
            upper, lower = brute.propagate_labels(
                self.at(threshold)
            ), brute.propagate_labels(self.at(threshold - 1))
            label_pairs = [(label, lower[vertex]) for vertex, label in upper.items()]
            n, counts = len(label_pairs), [
                Counter(labels).values() for labels in (label_pairs, *zip(*label_pairs))
            ]
            joint, *entropies = (
                -sum(size / n * math.log(size / n) for size in sizes)
                for sizes in counts
            )
            observed, x, y = (
                sum(math.comb(size, 2) for size in sizes) for sizes in counts
            )
            expected = x * y / math.comb(n, 2)
            yield threshold, n, 2 - 2 * joint / sum(entropies), (
                observed - expected
            ) / ((x + y) / 2 - expected)

    def similar_pairs_without_hubs(self):
        hubs = {
            item
            for item, users in self.users.items()
            if 10 * len(users) > len(self.items)
        }
        common = {(a, b): self.items[a] & self.items[b] for a, b in self.edges}
        return [
            (*edge, len(c - hubs), len(c & hubs))
            for edge, c in common.items()
            if len(c - hubs) >= 7
        ]

    def business_pair_load(self):
        edge_counts = Counter(
            item for a, b in self.edges for item in self.items[a] & self.items[b]
        )
        for item, users in self.users.items():
            eligible = sum(len(self.items[user]) >= 7 for user in users)
            yield item, len(users), eligible, math.comb(eligible, 2), edge_counts[item]

    def vertex_load(self):
        load = Counter()
        for root in self.near:
            hops, vertex_credit = brute.distances(self.near, root), Counter()
            for child in reversed(hops):
                parents = [
                    neighbour
                    for neighbour in self.near[child]
                    if hops[neighbour] < hops[child]
                ]
                vertex_credit.update(
                    {
                        p: (1 + vertex_credit[child]) / len(parents)
                        for p in parents
                        if p != root
                    }
                )
            load.update(vertex_credit)
        return [(vertex, float(load[vertex])) for vertex in self.near]

    def closeness_centrality(self):
        for vertex in self.near:
            hops = [n for n in brute.distances(self.near, vertex).values() if n]
            yield vertex, len(hops), len(hops) / sum(hops), sum(
                1 / n for n in hops
            ), max(hops)

    def component_shape(self):
        adj = brute.adjacency(self.friends)
        for label, members in brute.group_by_label(
            brute.components(self.friends)
        ).items():
            hops = [brute.distances(adj, vertex).values() for vertex in members]
            n = len(members)
            edge_count = sum(len(adj[vertex]) for vertex in members) // 2
            eccentricities = list(map(max, hops))
            yield label, n, edge_count, max(eccentricities), min(eccentricities), sum(
                map(sum, hops)
            ) / (n * (n - 1))

    def landmark_distances(self):
        adj = brute.adjacency(self.links)
        landmarks = rank_by_count(
            Counter({vertex: len(neighbours) for vertex, neighbours in adj.items()})
        )[:8]
        return [
            (landmark, *row)
            for landmark in landmarks
            for row in brute.distances(adj, landmark).items()
        ]

    def adjacency_entries(self):
        for members in brute.group_by_label(brute.components(self.edges)).values():
            for a, b in combinations_with_replacement(members, 2):
                expected = len(self.near[a]) * len(self.near[b]) / (2 * len(self.edges))
                yield a, b, float(b in self.near[a]), expected

    def partition_modularity(self):
        adj = brute.adjacency(self.friends)
        volume = 2 * len(self.friends)
        for column in ("club", "home_town"):
            labels = dict(self.read("user_profiles", "user_id", column))
            groups = brute.group_by_label(
                {vertex: labels.get(vertex) or (vertex,) for vertex in adj}
            )
            pairs = [
                pair
                for members in groups.values()
                for pair in product(members, members)
            ]
            expected = {(a, b): len(adj[a]) * len(adj[b]) / volume for a, b in pairs}
            terms = {
                (a, b): ((b in adj[a]) - expected[a, b]) / volume for a, b in pairs
            }
            q = sum(term for (a, b), term in terms.items() if a < b)
            yield column, len(groups), len(self.friends & terms.keys()), q, sum(
                terms.values()
            )

    def label_propagation_rounds(self):
        history = [brute.propagate_labels(self.edges, rounds) for rounds in range(11)]
        for n in range(1, 11):
            sizes = Counter(history[n].values())
            changed = [
                vertex
                for vertex in self.near
                if history[n][vertex] != history[n - 1][vertex]
            ]
            reverted = sum(
                n > 1 and history[n][vertex] == history[n - 2][vertex]
                for vertex in changed
            )
            yield n, len(sizes), max(sizes.values()), len(changed), reverted

    def weighted_label_propagation(self):
        return brute.propagate_labels(
            self.edges, weight=lambda a, b: len(self.items[a] & self.items[b])
        ).items()

    def business_communities(self):
        edges = overlap_counts(self.users, 7)
        adj = brute.adjacency(edges)
        return [
            (item, len(adj[item]), *rest)
            for item, *rest in with_community_sizes(brute.propagate_labels(edges))
        ]

    def town_communities(self):
        towns = dict(self.read("businesses", "business_id", "town"))
        for town, pairs in brute.group_by_label(
            {pair: towns.get(pair[1]) for pair in self.pairs}
        ).items():
            labels = brute.propagate_labels(overlap_counts(brute.item_sets(pairs), 7))
            yield from ((town, *row) for row in labels.items() if town)

    def copurchase_communities(self):
        return with_community_sizes(brute.propagate_labels(self.purchases))

    def connected_label_communities(self):
        internal_edges = [
            (a, b) for a, b in self.edges if self.labels[a] == self.labels[b]
        ]
        return [
            (v, self.labels[v], component)
            for v, component in brute.components(internal_edges, self.near).items()
        ]

    def outsider_communities(self):
        for user, neighbours in brute.adjacency(self.loose).items():
            labelled_neighbours = neighbours & self.labels.keys()
            votes = [
                (self.labels[v], len(self.items[user] & self.items[v]))
                for v in labelled_neighbours
            ]
            if votes and user not in self.labels:
                yield user, brute.weighted_majority_label(votes)

    def triangle_clustering(self):
        for vertex, neighbours in brute.adjacency(self.links).items():
            triangles = sum(
                pair in self.links for pair in combinations(sorted(neighbours), 2)
            )
            yield vertex, len(neighbours), triangles, triangles / max(
                math.comb(len(neighbours), 2), 1
            )

    def community_quality(self):
        for label, members in self.members.items():
            internal = [
                pair
                for pair in combinations(members, 2)
                if pair[1] in self.near[pair[0]]
            ]
            cut = sum(
                self.labels[neighbour] != label
                for vertex in members
                for neighbour in self.near[vertex]
            )
            density = (
                len(internal) / math.comb(len(members), 2) if len(members) > 1 else None
            )
            component_count = len(set(brute.components(internal, members).values()))
            yield label, len(members), len(internal), cut, density, cut / (
                2 * len(internal) + cut
            ), component_count

    def community_graph(self):
        labels = brute.propagate_labels(self.links)
        counts = Counter(tuple(sorted(map(labels.get, edge))) for edge in self.links)
        return [(*endpoints, edge_count) for endpoints, edge_count in counts.items()]

    def community_size_distribution(self):
        sizes = list(map(len, self.members.values()))
        for size, n in Counter(sizes).items():
            yield size, n, size * n, sum(
                other for other in sizes if other <= size
            ) / sum(sizes)

    def community_top_businesses(self):
        names = dict(self.read("businesses", "business_id", "business_name"))
        for label, members in self.members.items():
            counts = self.visited(members)
            for rank, item in enumerate(rank_by_count(counts)[:5], 1):
                yield label, rank, item, counts[item], counts[item] / len(
                    members
                ), names.get(item)

    def community_category_lift(self):
        tags = dict(self.read("businesses", "business_id", "categories"))

        def count_tags(users) -> tuple[Counter, int]:
            items = list(self.visited(users).elements())
            return Counter(
                tag for item in items for tag in set(tags.get(item) or ()) if tag
            ), len(items)

        overall_counts, overall_total = count_tags(self.near)
        for label, members in self.members.items():
            counts, total = count_tags(members)
            for tag, n in counts.items():
                yield label, tag, n, n / total, n / total * overall_total / overall_counts[
                    tag
                ]

    def boundary_users(self):
        for vertex, label in self.labels.items():
            counts = Counter(self.labels[neighbour] for neighbour in self.near[vertex])
            if external_degree := counts.total() - counts[label]:
                participation = 1 - sum(
                    (n / counts.total()) ** 2 for n in counts.values()
                )
                yield vertex, label, counts.total(), external_degree, len(
                    counts.keys() - {label}
                ), participation

    def community_leaders(self):
        adj = brute.adjacency(self.links)
        for label, members in brute.group_by_label(
            brute.propagate_labels(self.links)
        ).items():
            ranked = sorted(
                (-len(adj[v].intersection(members)), -len(adj[v]), v) for v in members
            )
            for rank, (neg_internal_degree, neg_degree, vertex) in enumerate(
                ranked[:3], 1
            ):
                yield label, rank, vertex, -neg_internal_degree, -neg_degree, len(
                    members
                )

    def community_recommendations(self):
        for members in self.members.values():
            counts = self.visited(members)
            for user in members:
                unseen = [
                    item
                    for item in rank_by_count(counts)
                    if counts[item] >= 2 and item not in self.items[user]
                ]
                yield from (
                    (user, rank, item, counts[item])
                    for rank, item in enumerate(unseen[:10], 1)
                )

    def community_evolution(self):
        visits, previous_labels = (
            self.read("visits", "user_id", "business_id", "logged_at"),
            {},
        )
        for year in (2022, 2023, 2024):
            items = brute.item_sets(
                row[:2] for row in visits if all(row) and row[2].year <= year
            )
            labels = brute.propagate_labels(overlap_counts(items, 7))
            for label, members in brute.group_by_label(labels).items():
                origins = Counter(
                    previous_labels[vertex]
                    for vertex in members
                    if vertex in previous_labels
                )
                origin = next(iter(rank_by_count(origins)), None)
                yield year, label, len(members), origin, origins[origin], len(
                    members
                ) - origins.total()
            previous_labels = labels

    def betweenness_after_unfriending(self):
        edges = set(self.friends)
        for _, op, *pair in sorted(
            set(self.read("friend_changes", "change_id", "op", "src", "dst"))
        ):
            if op in ("add", "remove"):
                edges = (
                    edges | undirected_edges([pair])
                    if op == "add"
                    else edges - undirected_edges([pair])
                )
        scores = map(brute.betweenness, (self.friends, edges))
        old, new = (
            {edge: float(score) for edge, score in exact.items()} for exact in scores
        )
        return [(*edge, old.get(edge), new.get(edge)) for edge in old | new]

    def local_community(self):
        adj = brute.adjacency(self.friends)
        return [row for seed in adj for row in brute.local_community(adj, seed)]

    def lockstep_groups(self):
        groups = brute.lockstep_groups(self.items, 3, 7)
        return [
            (rank, len(members), members, items)
            for rank, (members, items) in enumerate(groups, 1)
        ]

    def consensus_communities(self):
        return brute.consensus(self.edges, 20)

    def biconnected_blocks(self):
        return brute.biconnected_components(self.links)

    def link_betweenness(self):
        return [
            (*edge, float(score))
            for edge, score in brute.betweenness(self.links).items()
        ]

    def link_backbone(self):
        return brute.backbone(self.links)
