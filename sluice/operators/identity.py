"""Entity resolution for author records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.columns import alias_columns
from sluice.functions.text import null_if_empty, strip
from sluice.operators.graph import connected_components, links_by_shared_pair
from sluice.operators.joins import lookup, union_all
from sluice.storage.scratch import materialize


def resolve_people(authors: DataFrame) -> DataFrame:
    """Map each author row to the resolved person's first row and paper count.

    Two rows match if they have the same email, or the same name on two papers that also share
    another author name. Matching is transitive and ignores case and surrounding whitespace.
    """
    email = F.lower(strip("author_email"))
    nodes = authors.select(
        "paper_id",
        "author_pos",
        *alias_columns(
            name=null_if_empty(F.lower(strip("author_name"))),
            email=F.when(email.contains("@"), email),
            node=F.monotonically_increasing_id(),
        ),
    )
    # Materialize so that the generated ids are stable across reads.
    nodes = materialize(nodes, "author-rows")
    components = connected_components(
        union_all([_email_links(nodes), _name_links(nodes)])
    )

    labelled = lookup(nodes, components, ["node"]).selectExpr(
        "paper_id", "author_pos", "coalesce(component, node) AS person"
    )
    first_position = F.min("author_pos").alias("author_pos")
    authorships = labelled.groupBy("person", "paper_id").agg(first_position)
    people = authorships.groupBy("person").agg(
        F.min(F.struct("paper_id", "author_pos")).alias("first"),
        F.count("*").alias("person_papers"),
    )
    return lookup(labelled, people, ["person"]).selectExpr(
        "paper_id",
        "author_pos",
        "first.paper_id AS person_paper_id",
        "first.author_pos AS person_author_pos",
        "person_papers",
    )


def _email_links(nodes: DataFrame) -> DataFrame:
    with_email = nodes.filter(F.isnotnull("email"))
    min_nodes = with_email.groupBy("email").agg(F.min("node").alias("v"))
    return lookup(with_email, min_nodes, ["email"]).selectExpr("node AS u", "v")


def _name_links(nodes: DataFrame) -> DataFrame:
    """Return edges between author rows matched by name.

    Duplicate names on a paper are represented by one node, and are linked to it only if that node
    has a match on another paper.
    """
    min_node = F.min("node").over(Window.partitionBy("paper_id", "name"))
    with_name = nodes.filter(F.isnotnull("name")).withColumn("v", min_node)
    memberships = with_name.filter("node = v").selectExpr(
        "paper_id AS group", "name AS member", "node"
    )
    links = materialize(
        links_by_shared_pair(memberships).filter("u != v").distinct(), "name-links"
    )
    linked_nodes = links.selectExpr("explode(array(u, v)) AS v")
    same_name_links = with_name.filter("node != v").selectExpr("node AS u", "v")
    return links.unionByName(
        lookup(same_name_links, linked_nodes.distinct(), ["v"], "left_semi")
    )
