-- uses: published_items, accession_years
WITH file AS (
    SELECT up.parent_id AS item_id, bitstream_id
    FROM catalog_link up
    JOIN named_resource bundle ON bundle.resource_type_id = 1 AND bundle.resource_id = up.child_id
    JOIN catalog_link down ON down.link_table = 'bundle2bitstream' AND down.parent_id = up.child_id
    JOIN bitstream ON bitstream_id = down.child_id
    WHERE up.link_table = 'item2bundle' AND bundle.name = 'ORIGINAL' AND NOT deleted
), counted AS (
    SELECT accession_year = '2023' AS in_year,
           EXISTS (SELECT 1 FROM file WHERE file.item_id = i.item_id) AS content,
           EXISTS (SELECT 1 FROM file JOIN resourcepolicy ON resource_id = bitstream_id
                   WHERE file.item_id = i.item_id AND resource_type_id = 0
                     AND start_date > DATE '2025-01-20') AS embargoed
    FROM published_items i LEFT JOIN accession_years USING (item_id)
    WHERE owning_collection IN (SELECT resource_id FROM handle
                                WHERE resource_type_id = 3 AND handle.handle = '990001/2')
)
SELECT count(*) FILTER (content AND NOT embargoed) AS icount_1_bitstream_notembargo,
       count(*) FILTER (embargoed) AS icount_2_bitstream_embargo,
       count(*) FILTER (content) AS icount_3_bitstream_total,
       count(*) FILTER (NOT content) AS icount_4_notbitstream_total,
       count(*) AS icount_7_total,
       '2023' AS for_year,
       count(*) FILTER (in_year AND NOT content) AS icount_5_notbitstream_year,
       count(*) FILTER (in_year AND content) AS icount_6_bitstream_year,
       '2025-01-20 00:00:00' AS now,
       'Collection-Handle-990001/2-Only' AS db_range
FROM counted
