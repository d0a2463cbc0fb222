"""Jobs paired with the DuckDB SQL that states their result."""

from mapwrangle.plans import cleaning, jobs, quality, reports, shaping

CASES = {
    "split_tag_key": (cleaning.split_tag_key, cleaning.SPLIT_TAG_KEY_SQL),
    "split_language_key": (cleaning.split_language_key, cleaning.SPLIT_LANGUAGE_KEY_SQL),
    "trim_text": (cleaning.trim_text, cleaning.TRIM_TEXT_SQL),
    "clean_street_name": (cleaning.clean_street_name, cleaning.CLEAN_STREET_NAME_SQL),
    "street_road_case": (cleaning.street_road_case, cleaning.STREET_ROAD_CASE_SQL),
    "street_main_cross_case": (cleaning.street_main_cross_case, cleaning.STREET_MAIN_CROSS_CASE_SQL),
    "street_expand_rd": (cleaning.street_expand_rd, cleaning.STREET_EXPAND_RD_SQL),
    "street_expand_mn": (cleaning.street_expand_mn, cleaning.STREET_EXPAND_MN_SQL),
    "street_suffix_main": (cleaning.street_suffix_main, cleaning.STREET_SUFFIX_MAIN_SQL),
    "street_expand_crs": (cleaning.street_expand_crs, cleaning.STREET_EXPAND_CRS_SQL),
    "street_suffix_cross": (cleaning.street_suffix_cross, cleaning.STREET_SUFFIX_CROSS_SQL),
    "street_drop_area": (cleaning.street_drop_area, cleaning.STREET_DROP_AREA_SQL),
    "clean_street_name_corrected": (cleaning.clean_street_name_corrected, cleaning.CLEAN_STREET_NAME_CORRECTED_SQL),
    "street_name_changes": (cleaning.street_name_changes, cleaning.STREET_NAME_CHANGES_SQL),
    "shape_node_tags_corrected": (shaping.shape_node_tags_corrected, shaping.SHAPE_NODE_TAGS_CORRECTED_SQL),
    "shape_way_tags_corrected": (shaping.shape_way_tags_corrected, shaping.SHAPE_WAY_TAGS_CORRECTED_SQL),
    "top_cuisines_corrected": (reports.top_cuisines_corrected, reports.TOP_CUISINES_CORRECTED_SQL),
    "strip_quotes": (cleaning.strip_quotes, cleaning.STRIP_QUOTES_SQL),
    "underscores_to_spaces": (cleaning.underscores_to_spaces, cleaning.UNDERSCORES_TO_SPACES_SQL),
    "audit_tag_keys": (cleaning.audit_tag_keys, cleaning.AUDIT_TAG_KEYS_SQL),
    "shape_nodes": (shaping.shape_nodes, shaping.SHAPE_NODES_SQL),
    "shape_ways": (shaping.shape_ways, shaping.SHAPE_WAYS_SQL),
    "shape_node_tags": (shaping.shape_node_tags, shaping.SHAPE_NODE_TAGS_SQL),
    "shape_way_tags": (shaping.shape_way_tags, shaping.SHAPE_WAY_TAGS_SQL),
    "shape_way_nodes": (shaping.shape_way_nodes, shaping.SHAPE_WAY_NODES_SQL),
    "validate_schema": (quality.validate_schema, quality.VALIDATE_SCHEMA_SQL),
    "validate_or_fail": (quality.validate_or_fail, quality.VALIDATE_OR_FAIL_SQL),
    "check_primary_keys": (quality.check_primary_keys, quality.CHECK_PRIMARY_KEYS_SQL),
    "check_foreign_keys": (quality.check_foreign_keys, quality.CHECK_FOREIGN_KEYS_SQL),
    "duplicate_element_rows": (quality.duplicate_element_rows, quality.DUPLICATE_ELEMENT_ROWS_SQL),
    "language_node_tags": (reports.language_node_tags, reports.LANGUAGE_NODE_TAGS_SQL),
    "language_way_tags": (reports.language_way_tags, reports.LANGUAGE_WAY_TAGS_SQL),
    "top_amenities": (reports.top_amenities, reports.TOP_AMENITIES_SQL),
    "top_banks": (reports.top_banks, reports.TOP_BANKS_SQL),
    "food_node_ids": (reports.food_node_ids, reports.FOOD_NODE_IDS_SQL),
    "top_cuisines": (reports.top_cuisines, reports.TOP_CUISINES_SQL),
    "road_count": (reports.road_count, reports.ROAD_COUNT_SQL),
    "busiest_nodes": (reports.busiest_nodes, reports.BUSIEST_NODES_SQL),
    "busiest_node_tags": (reports.busiest_node_tags, reports.BUSIEST_NODE_TAGS_SQL),
    "busiest_node_locations": (reports.busiest_node_locations, reports.BUSIEST_NODE_LOCATIONS_SQL),
    "count_nodes": (reports.count_nodes, reports.COUNT_NODES_SQL),
    "count_node_tags": (reports.count_node_tags, reports.COUNT_NODE_TAGS_SQL),
    "count_ways": (reports.count_ways, reports.COUNT_WAYS_SQL),
    "count_way_nodes": (reports.count_way_nodes, reports.COUNT_WAY_NODES_SQL),
    "count_way_tags": (reports.count_way_tags, reports.COUNT_WAY_TAGS_SQL),
    "table_row_counts": (reports.table_row_counts, reports.TABLE_ROW_COUNTS_SQL),
    "distinct_contributors": (reports.distinct_contributors, reports.DISTINCT_CONTRIBUTORS_SQL),
    "top_contributors": (reports.top_contributors, reports.TOP_CONTRIBUTORS_SQL),
    "contributor_ranking": (reports.contributor_ranking, reports.CONTRIBUTOR_RANKING_SQL),
    "user_uid_conflicts": (reports.user_uid_conflicts, reports.USER_UID_CONFLICTS_SQL),
    "way_node_degree": (reports.way_node_degree, reports.WAY_NODE_DEGREE_SQL),
    "junction_nodes": (reports.junction_nodes, reports.JUNCTION_NODES_SQL),
    "top_junctions": (reports.top_junctions, reports.TOP_JUNCTIONS_SQL),
    "amenity_grid_density": (reports.amenity_grid_density, reports.AMENITY_GRID_DENSITY_SQL),
    "way_lengths": (reports.way_lengths, reports.WAY_LENGTHS_SQL),
    "tag_key_counts": (reports.tag_key_counts, reports.TAG_KEY_COUNTS_SQL),
    "latest_nodes": (reports.latest_nodes, reports.LATEST_NODES_SQL),
    "edits_per_year": (reports.edits_per_year, reports.EDITS_PER_YEAR_SQL),
    "elements_to_tables": (jobs.elements_to_tables, jobs.ELEMENTS_TO_TABLES_SQL),
    "extract_to_csv": (jobs.extract_to_csv, jobs.EXTRACT_TO_CSV_SQL),
    "csv_export": (jobs.csv_export, jobs.CSV_EXPORT_SQL),
    "load_tables": (jobs.load_tables, jobs.LOAD_TABLES_SQL),
    "reload_tables": (jobs.reload_tables, jobs.RELOAD_TABLES_SQL),
    "csv_import": (jobs.csv_import, jobs.CSV_IMPORT_SQL),
    "validated_elements_to_tables": (jobs.validated_elements_to_tables, jobs.VALIDATED_ELEMENTS_TO_TABLES_SQL),
    "create_tables": (jobs.create_tables, jobs.CREATE_TABLES_SQL),
}
