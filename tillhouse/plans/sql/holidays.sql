-- The official holidays.
SELECT unnest([20190101, 20190104, 20190106, 20190212, 20190302, 20190304, 20190320, 20130327])
  AS date_key
