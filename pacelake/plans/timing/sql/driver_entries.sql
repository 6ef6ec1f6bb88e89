SELECT driver_number, name_acronym AS driver, last_name, team_name AS constructor
FROM drivers
QUALIFY entry_no = min(entry_no) OVER (PARTITION BY driver_number)
