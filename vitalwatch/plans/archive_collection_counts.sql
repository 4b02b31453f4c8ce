SELECT CASE WHEN contains(topic, 'heartrate') THEN 'heartrate'
     WHEN contains(topic, 'temperature') THEN 'temperature'
     WHEN contains(topic, 'oxygen') THEN 'oxygen'
     WHEN contains(topic, 'bloodpressure') THEN 'bloodpressure'
     WHEN contains(topic, 'respiratoryrate') THEN 'respiratoryrate'
     WHEN contains(topic, 'critical') THEN 'alerts_critical'
     WHEN contains(topic, 'warning') THEN 'alerts_warning' END AS collection, count(*) AS documents FROM telemetry_log WHERE (CASE WHEN contains(topic, 'heartrate') THEN 'heartrate'
     WHEN contains(topic, 'temperature') THEN 'temperature'
     WHEN contains(topic, 'oxygen') THEN 'oxygen'
     WHEN contains(topic, 'bloodpressure') THEN 'bloodpressure'
     WHEN contains(topic, 'respiratoryrate') THEN 'respiratoryrate'
     WHEN contains(topic, 'critical') THEN 'alerts_critical'
     WHEN contains(topic, 'warning') THEN 'alerts_warning' END) IS NOT NULL GROUP BY 1
