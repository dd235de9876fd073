SELECT row_no,
    if(equipment = 'Dry Van', 1, 0) AS equipment_dry_van,
    if(equipment = 'Reefer', 1, 0) AS equipment_reefer,
    if(equipment = 'Flatbed', 1, 0) AS equipment_flatbed,
    1 - equipment_dry_van - equipment_reefer - equipment_flatbed AS equipment_unknown,
    equipment_dry_van * ln(1 + distance) AS equipment_dry_van_log_distance,
    equipment_dry_van * cleaned.market_index AS equipment_dry_van_market_index,
    equipment_reefer * ln(1 + distance) AS equipment_reefer_log_distance,
    equipment_reefer * cleaned.market_index AS equipment_reefer_market_index,
    equipment_flatbed * ln(1 + distance) AS equipment_flatbed_log_distance,
    equipment_flatbed * cleaned.market_index AS equipment_flatbed_market_index,
    equipment_unknown * ln(1 + distance) AS equipment_unknown_log_distance,
    equipment_unknown * cleaned.market_index AS equipment_unknown_market_index
FROM {apply_cleaning} cleaned JOIN {usable_history} USING (row_no)
