SELECT * FROM (SELECT race, circuit, driver, constructor FROM $value)
UNPIVOT (category FOR feature IN (race, circuit, driver, constructor))
