"""Common English and programming words that make up typical identifiers."""

COMMON_WORDS = """
    abstract accept access account action active adapter add address after alias all allow amount
    analysis and append application archive argument array assert async attribute authority auto
    available background backup balance base batch before begin between binary block body boolean
    bottom bound box branch break buffer build business button byte cache calculate callback cancel
    capacity category change channel character check child choice class clear client close code
    collection column command comment compare complete condition config connection constant content
    context control convert copy count create current cursor custom database debug decimal decode
    default define delete dependency description detail device dictionary different directory
    display document double download driver dump dynamic each edge editor element empty enable
    encoding engine entry environment equal error escape event example exception execute exist
    expected export expression extension factory failure feature fetch field file filter find first
    fixed flag float flush folder follow for format forward frame frequency from function future
    generate get global government graph group handler hash header height helper history hook host
    identifier ignore image implementation import include index information initial input insert
    instance integer interface internal interrupt invalid item iterator job join json keyword
    knowledge label language layout left length level library limit line link list load local lock
    logger lookup loop main make manager mapping match maximum member memory message method minimum
    missing model module multiple name network new next node normal not notify null number object
    offset only open operation option order original output overflow owner package page parameter
    parent parser partial path pattern payload pending permission platform policy position prefix
    print priority private process program project property protocol provider proxy public query
    queue quote raise range raw reader ready receive record reference register relative release
    remove replace report request required reset resolve resource response result return right root
    runtime sample save schedule schema script search section security select send sequence server
    service session settings shutdown signal simple size skip socket source special split stack
    standard start state status stop storage stream string structure submit success suffix support
    switch symbol syntax system table target task template test text the thread through timeout
    trace transaction transport type unique unknown update upper user utility validate value
    variable verify version view visit wait warning weight when width window with worker wrapper
    write year yield zero zone
""".split()
