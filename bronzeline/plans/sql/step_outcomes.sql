-- Outcome and state of each load or extract step update.
SELECT event_id,
       CASE WHEN Notebook_Name = 'NB_load_step' THEN
              CASE WHEN contains(coalesce(Run_Message, ''), 'Error') THEN 'Error Occurred'
                   WHEN contains(coalesce(Run_Message, ''), 'Halt') THEN 'Process Halted'
                   WHEN contains(coalesce(Run_Message, ''), 'Failed') THEN 'Process Failed'
                   ELSE 'Completed' END
            ELSE CASE WHEN contains(coalesce(Run_Message, ''), 'Error') OR contains(coalesce(Run_Message, ''), 'Halt')
                           OR contains(coalesce(Run_Message, ''), 'Failed') THEN 'Process Halted'
                      ELSE 'Completed' END END AS outcome,
       CASE WHEN (CASE WHEN Notebook_Name = 'NB_load_step' THEN
                         contains(coalesce(Run_Message, ''), 'Error') OR contains(coalesce(Run_Message, ''), 'Halt')
                         OR contains(coalesce(Run_Message, ''), 'Failed')
                       ELSE contains(coalesce(Run_Message, ''), 'Error') OR contains(coalesce(Run_Message, ''), 'Halt')
                         OR contains(coalesce(Run_Message, ''), 'Failed') END) THEN 'E' ELSE 'Y' END AS state
FROM run_event
WHERE event_kind = 'log_update' AND Notebook_Name IN ('NB_load_step', 'NB_extract_step')
