-- uses: power_collection
SELECT ts::TIMESTAMPTZ AS ts,
       servername,
       minconsumedwatts::DOUBLE AS minconsumedwatts,
       averageconsumedwatts::DOUBLE AS averageconsumedwatts,
       maxconsumedwatts::DOUBLE AS maxconsumedwatts,
       intervalinmin::DOUBLE AS intervalinmin
FROM power_collection
